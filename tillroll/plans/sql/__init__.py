"""Reference SQL for the jobs, written for DuckDB over the raw tables.

Each ``NAME.sql`` file beside this module states in plain SQL what the job
``NAME`` returns, over views named after the tables (``sale_records``,
``age_bands``, ``extract_lines``).  The SQL is written independently of the
Spark plans (window functions and joins where the jobs aggregate and pivot)
so that comparing the two tests both.

Files share some pieces of text, substituted by :func:`reference_sql`:

* ``{clean_sales}``: the clean table as a query (the text of ``clean_sales.sql``);
* ``{purchase_day}``: the purchase-date expression over ``Day``, ``Month`` and ``Year``;
* ``{parsed_lines}``: the data lines of ``extract_lines`` with their typed
  fields and a ``readable`` flag (the text of ``_parsed_lines.sql``);
* ``{annual_sales_report}`` and ``{annual_profit_report}``: those reports as queries.

and two macros whose arguments must not contain commas or parentheses:

* ``PCT(n, d)``: ``n / d x 100`` as ``DECIMAL(18,2)``, exact, half away from
  zero, NULL for a zero divisor (integer arithmetic on ``HUGEINT``);
* ``CHANGE(cur, prev)``: the change label, bare ``'%'`` when undefined.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

HERE = Path(__file__).parent

_MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

_BLANKS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _purchase_day() -> str:
    names = [(name, i + 1) for i, name in enumerate(_MONTHS)] + [
        (name[:3], i + 1) for i, name in enumerate(_MONTHS) if name != "may"
    ]
    cases = " ".join(f"WHEN '{name}' THEN {num}" for name, num in names)
    month = f"(CASE lower(trim(Month, {_BLANKS})) {cases} END)"
    first = f"make_date(Year, {month}, 1)"
    valid = f"Year BETWEEN 1 AND 9999 AND {month} IS NOT NULL AND Day BETWEEN 1 AND day(last_day({first}))"
    return f"(CASE WHEN {valid} THEN make_date(Year, {month}, Day) END)"


def _pct(n: str, d: str) -> str:
    def whole(x: str) -> str:
        return f"abs(CAST(({x}) * 100 AS HUGEINT))"

    hundredths = f"sign({n}) * sign({d}) * (({whole(n)} * 20000 + {whole(d)}) // (2 * {whole(d)}))"
    return (
        f"(CASE WHEN ({d}) <> 0 THEN CAST(CAST({hundredths} AS DECIMAL(20,0)) * 0.01::DECIMAL(3,2)"
        f" AS DECIMAL(18,2)) END)"
    )


_PCT = re.compile(r"PCT\(([^,()]+),\s*([^,()]+)\)")
_CHANGE = re.compile(r"CHANGE\(([^,()]+),\s*([^,()]+)\)")


def _expand(sql: str) -> str:
    sql = _CHANGE.sub(
        lambda m: f"concat(coalesce(CAST(PCT({m[1]} - {m[2]}, {m[2]}) AS VARCHAR), ''), '%')", sql
    )
    return _PCT.sub(lambda m: _pct(m[1].strip(), m[2].strip()), sql)
