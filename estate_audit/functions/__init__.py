"""Column expressions: keys, the usage scale, loose numbers and raw_data blobs."""

from estate_audit.functions.blobs import blob_has_key, blob_value, parse_raw_data
from estate_audit.functions.keys import normalize_key, present, strip_outer_whitespace
from estate_audit.functions.numbers import digits_to_int, fill_from_blob, to_int_or_zero
from estate_audit.functions.usage import rank_symbol, result_rank, result_symbol, symbol_rank

__all__ = [
    "blob_has_key", "blob_value", "parse_raw_data", "normalize_key", "present",
    "strip_outer_whitespace", "digits_to_int", "fill_from_blob", "to_int_or_zero",
    "rank_symbol", "result_rank", "result_symbol", "symbol_rank",
]
