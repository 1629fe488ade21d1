"""DataFrame-to-DataFrame operations shared by the reports."""

from estate_audit.operators.columns import (
    conform_columns, empty_report, ensure_columns, fill_blanks, normalize_headers,
    null_placeholders, order_columns, prune_columns, qcol, rename_columns, select_names,
)
from estate_audit.operators.options import (
    OptionNameClash, attach_symbols, check_option_names, max_rank, option_facts, pivot_symbols,
)
from estate_audit.operators.rows import (
    ORDER_COLS, drop_order, first_per_key, global_position, with_table_order,
)

__all__ = [
    "conform_columns", "empty_report", "ensure_columns", "fill_blanks", "normalize_headers",
    "null_placeholders", "order_columns", "prune_columns", "qcol", "rename_columns", "select_names",
    "OptionNameClash",
    "attach_symbols", "check_option_names", "max_rank", "option_facts", "pivot_symbols",
    "ORDER_COLS", "drop_order", "first_per_key", "global_position",
    "with_table_order",
]
