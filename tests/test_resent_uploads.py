"""Upload files sent twice, on lines made up for the test."""

from datetime import datetime

from riskloom.operators.resent import resent_uploads
from riskloom.sources.uploads import UPLOAD_SCHEMA


def _lines(upload: str, day: int, ages: dict) -> list[dict]:
    time = datetime(2024, 1, day)
    blank = dict.fromkeys(UPLOAD_SCHEMA.names)
    return [blank | {"upload_id": upload, "row_num": n, "uploaded_at": time, "received_at": time,
                     "file_name": f"{upload}.csv", "ID": str(n), "AGE": age} for n, age in ages.items()]


def test_only_equal_files_are_found(spark):
    file = {1: "30", 2: None}
    first = _lines("b", 2, file)
    rows = [*first, *first, *_lines("a", 3, file), *_lines("c", 2, file),
            *_lines("empty-text", 4, {1: "30", 2: ""}), *_lines("other-value", 4, {1: "31", 2: None}),
            *_lines("shorter", 4, {1: "30"}), *_lines("swapped", 4, {1: None, 2: "30"})]
    found = resent_uploads(spark.createDataFrame(rows, UPLOAD_SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [("a", "b", 2, datetime(2024, 1, 3)), ("c", "b", 2, datetime(2024, 1, 2))]


def test_no_uploads(spark):
    assert resent_uploads(spark.createDataFrame([], UPLOAD_SCHEMA)).count() == 0
