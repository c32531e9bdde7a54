"""Column helpers: exact integer arithmetic, date parsing, batch-id text rules."""

from shelfwise.functions.exact import ceil_div, round_ratio, round_up_to_multiple, nonzero

__all__ = [
    "ceil_div", "round_ratio", "round_up_to_multiple", "nonzero",
    
]
