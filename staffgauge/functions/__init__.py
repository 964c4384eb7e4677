"""Column expressions and small DataFrame helpers shared by the operators."""

from staffgauge.functions.labels import label_key, strip_marker, canonical_map
from staffgauge.functions.numeric import (
    dec,
    ratio_round,
    share_square,
)
from staffgauge.functions.joins import bounded_broadcast

__all__ = [
    "label_key",
    "strip_marker",
    "canonical_map",
    "dec",
    "ratio_round",
    "share_square",
    "bounded_broadcast",
]
