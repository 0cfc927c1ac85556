"""Column roles and documented codes of the card-account schema.

Operators take these lists as defaults, so the same code runs on any table
that follows the layout: six months of repayment status, bills and payments,
three coded demographic columns and a 0/1 label.
"""

from __future__ import annotations

MONTHS = (1, 2, 3, 4, 5, 6)

# Raw extract: the newest status column is called PAY_0 and there is no PAY_1.
RAW_STATUS = ("PAY_0", "PAY_2", "PAY_3", "PAY_4", "PAY_5", "PAY_6")
STATUS = tuple(f"PAY_{m}" for m in MONTHS)
BILLS = tuple(f"BILL_AMT{m}" for m in MONTHS)
PAYMENTS = tuple(f"PAY_AMT{m}" for m in MONTHS)

ID = "ID"
LABEL = "label"

# Raw column order as delivered.
RAW_COLUMNS = (
    ("ID", "LIMIT_BAL", "SEX", "EDUCATION", "MARRIAGE", "AGE")
    + RAW_STATUS
    + BILLS
    + PAYMENTS
    + ("label",)
)
CLEAN_COLUMNS = tuple("PAY_1" if c == "PAY_0" else c for c in RAW_COLUMNS)

# The fourteen amount and demographic columns used by the numeric reports.
NUMERIC = ("LIMIT_BAL", "AGE") + BILLS + PAYMENTS
CATEGORIES = ("SEX", "EDUCATION", "MARRIAGE")
# Category columns of the profiling reports: decoded categories, statuses, label.
PROFILE_CATEGORIES = CATEGORIES + STATUS + (LABEL,)
# The nine columns tested for association with the label.
ASSOCIATION_CATEGORIES = CATEGORIES + STATUS

# Documented codes: SEX 1 male, 2 female; EDUCATION 1 graduate school,
# 2 university, 3 high school, 4 others; MARRIAGE 1 married, 2 single,
# 3 divorce.  Every other code is undocumented and counts as missing.
CODE_LEVELS = {
    "SEX": {1: "male", 2: "female"},
    "EDUCATION": {1: "graduate school", 2: "university", 3: "high school", 4: "others"},
    "MARRIAGE": {1: "married", 2: "single", 3: "divorce"},
}

# Documented order of the ordered categories, lowest first.
LEVEL_ORDER = {
    "EDUCATION": ("high school", "university", "graduate school", "others"),
    "MARRIAGE": ("single", "married", "divorce"),
}

# Repayment status codes.
NO_CONSUMPTION = -2
PAID_DULY = -1


def one_hot_name(column: str, level: str) -> str:
    """Name of the one-hot flag of a level; spaces become underscores."""
    return f"{column}_{level.replace(' ', '_')}"


def one_hot_columns(levels: dict[str, dict[int, str]] | None = None) -> tuple[str, ...]:
    """One-hot flag names of every documented level, levels sorted by name."""
    levels = CODE_LEVELS if levels is None else levels
    out: list[str] = []
    for column in CATEGORIES:
        for level in sorted(levels[column].values()):
            out.append(one_hot_name(column, level))
    return tuple(out)


ONE_HOT = one_hot_columns()

# Encoded feature order: amounts, the average bill, then per month the two
# status flags and the delay, then the one-hot flags.
STATUS_FEATURES = tuple(
    name
    for m in MONTHS
    for name in (f"PAY_{m}_no_consumption", f"PAY_{m}_paid_duly", f"PAY_{m}_delay")
)
DELAYS = tuple(f"PAY_{m}_delay" for m in MONTHS)
FLAGS = tuple(
    name for m in MONTHS for name in (f"PAY_{m}_no_consumption", f"PAY_{m}_paid_duly")
)
FEATURES = NUMERIC + ("avg_bill",) + STATUS_FEATURES + ONE_HOT
# The 21 features that are scaled: amounts, average bill and delays.
SCALED_FEATURES = NUMERIC + ("avg_bill",) + DELAYS
BOOLEAN_FEATURES = FLAGS + ONE_HOT
