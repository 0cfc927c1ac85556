"""PCA, information, naive Bayes and persistence against numpy computations."""

import numpy as np
import pytest

from riskloom import config


@pytest.fixture(scope="module")
def encoded(spark, small_dir):
    from riskloom.plans.accounts import encoded_accounts

    return encoded_accounts(spark, small_dir).persist()


def _matrix(df, cols):
    return np.array([[float(v) for v in r] for r in df.select(*cols).collect()])


def test_pca_matches_numpy(encoded):
    from riskloom.operators.pca import fit_pca

    feats = list(config.FEATURES)
    fit = fit_pca(encoded, feats)
    x = _matrix(encoded, feats)
    sd = x.std(axis=0)
    z = (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(-vals)
    vals, vecs = vals[order], vecs[:, order]
    ratios = vals / vals.sum()
    assert fit.ratios[:10] == pytest.approx(ratios[:10], abs=1e-8)
    for j in range(5):
        a = np.abs(vecs[:, j])
        first = int(np.nonzero(a >= a.max() - 1e-9)[0][0])
        v = vecs[:, j] * np.sign(vecs[first, j])
        assert fit.components[j] == pytest.approx(v, abs=1e-6)
    assert fit.choose_k() == int(np.argmax(np.cumsum(ratios) >= 0.8)) + 1


def test_naive_bayes_matches_numpy(spark, encoded):
    from riskloom.operators import models as M

    feats = list(config.FEATURES)
    model = M.model_pipeline("naive_bayes", feats).fit(encoded)
    got = np.array([r.probability for r in M.score(model, encoded).collect()])
    x = _matrix(encoded, feats)
    y = _matrix(encoded, [config.LABEL])[:, 0]
    eps = 1e-9 * x.var(axis=0).max()
    logp = []
    for c in (0, 1):
        xc = x[y == c]
        mu, var = xc.mean(axis=0), xc.var(axis=0) + eps
        ll = -0.5 * np.sum(np.log(2 * np.pi * var) + (x - mu) ** 2 / var, axis=1)
        logp.append(np.log(len(xc) / len(x)) + ll)
    logp = np.array(logp)
    want = 1 / (1 + np.exp(logp[0] - logp[1]))
    assert got == pytest.approx(want, abs=1e-6)


def test_saved_pipeline_scores_raw_rows_identically(spark, small_dir, encoded, tmp_path):
    from pyspark.ml import PipelineModel

    from riskloom.operators import models as M
    from riskloom.plans.accounts import raw_accounts
    from riskloom.operators.cleaning import clean_accounts

    model = M.model_pipeline("naive_bayes", list(config.FEATURES)).fit(encoded)
    path = str(tmp_path / "pipeline")
    model.write().save(path)
    loaded = PipelineModel.load(path)
    raw = clean_accounts(raw_accounts(spark, small_dir))
    a = M.score(model, encoded)
    b = M.score(loaded, raw)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
