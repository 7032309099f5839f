"""Column builders: pure expressions that stay inside whole-stage codegen."""

from equiscan.functions.labels import (
    PULLBACK_EDGES,
    RSI_BANDS,
    dip,
    dip_pct,
    margin_decimal,
    margin_double,
    net_margin_label,
    profitability,
    pullback_category,
    rsi_level,
)
from equiscan.functions.text import (
    TRAILER_PREFIX,
    counted_symbol,
    has_special_symbol_chars,
    normalize_symbol,
    normalize_ticker,
    trim_ws,
)
from equiscan.functions.numeric import in_billions, nan_to_null, round_half_away

__all__ = [
    "PULLBACK_EDGES", "RSI_BANDS", "TRAILER_PREFIX", "counted_symbol", "dip",
    "dip_pct", "has_special_symbol_chars", "in_billions", "margin_decimal",
    "margin_double", "nan_to_null", "net_margin_label",
    "normalize_ticker", "profitability", "pullback_category", "round_half_away",
    "rsi_level", "trim_ws",
]
