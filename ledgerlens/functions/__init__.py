"""Column expressions: each function returns a Spark ``Column``."""

from ledgerlens.functions.dates import epoch_seconds, months_30d, yymmdd_to_date
from ledgerlens.functions.ledger import normalized_type, signed_amount
from ledgerlens.functions.offers import nearest_term, offer_amount, threshold_label

__all__ = [
    "epoch_seconds", "months_30d", "yymmdd_to_date", "normalized_type",
    "signed_amount", "nearest_term", "offer_amount", "threshold_label",
]
