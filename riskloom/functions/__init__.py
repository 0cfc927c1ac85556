"""Column expressions shared by the operators (all JVM-side built-ins)."""

from riskloom.functions.codes import decode_code, level_rank
from riskloom.functions.groups import feature_group

__all__ = [
    "decode_code",
    "feature_group",
    "level_rank",
]
