"""equiscan: an equity screening engine built on Spark DataFrames.

The package turns landed price bars, income statement line items, exchange
symbol directories and index membership pages into validated tables, computes
per-stock indicators (RSI, 52-week high, pullback), removes stocks with
incomplete data and screens for profitable, oversold companies.

Layout:

- ``schemas``      declared schemas of the raw inputs and the stored tables
- ``sources``      readers for landed tables, directory files and HTML pages
- ``functions``    Column builders (labels, margins, ticker normalisation)
- ``operators``    DataFrame transforms (dedupe, indicators, reshape, checks)
- ``plans``        end-to-end jobs (loads, purge, screens, reports)
- ``streaming``    Structured Streaming versions of the ingest jobs
- ``store``        snapshot tables with atomic, multi-table publishing
"""

__version__ = "0.1.0"
