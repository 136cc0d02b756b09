"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is a complete query over tables registered under
their own names (``invoices``, ``line_items``, ``invoice_csv_lines``,
``line_item_csv_lines``). The rule definitions shared by many queries live
once in ``_rules.sql`` and are spliced in where a file says ``$rules``
(or ``$rules_as_of``, ``$rules_t1``, ``$rules_t2`` for the feed as it stood
at a past moment); CSV parsing lives in ``_invoice_csv.sql`` and
``_line_item_csv.sql`` (``$invoice_csv``, ``$line_item_csv``), and what invoices still owe in
``_balances.sql`` (``$balances``). The SQL is written the straightforward way (for example
a ``lag`` over every invoice of a vendor) so that it checks the Spark plans,
which compute the same results by skew-safe routes.
"""

from pathlib import Path
from string import Template

_DIR = Path(__file__).parent


def _rules(prefix: str, invoices: str, line_items: str) -> str:
    text = (_DIR / "_rules.sql").read_text()
    return Template(text).substitute(p=prefix, invoices=invoices, line_items=line_items)


def _csv(kind: str, prefix: str, lines: str) -> str:
    text = (_DIR / f"_{kind}_csv.sql").read_text()
    return Template(text).substitute(p=prefix, lines=lines)


def _received_by(table: str, moment: str) -> str:
    return f"(SELECT * FROM {table} WHERE received_at <= CAST('{moment}' AS TIMESTAMPTZ))"


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str, **params: str) -> str:
    """The reference SQL of ``name`` with its parameters filled in."""
    return expand((_DIR / f"{name}.sql").read_text(), **params)


def expand(text: str, **params: str) -> str:
    """Fill the shared fragments and the parameters into SQL ``text``."""
    values = dict(params)
    fragments = {
        "rules": _rules("", "invoices", "line_items"),
        "balances": (_DIR / "_balances.sql").read_text().rstrip(),
        "invoice_csv": _csv("invoice", "", "invoice_csv_lines"),
        "line_item_csv": _csv("line_item", "", "line_item_csv_lines"),
        "line_item_csv_li": _csv("line_item", "li_", "line_item_csv_lines"),
        "rules_merged": _rules("m_", "merged_invoices", "merged_line_items"),
        "rules_csv": _rules("c_", "csv_invoices", "li_scan"),
    }
    if "as_of" in values:
        fragments["rules_as_of"] = _rules(
            "", _received_by("invoices", values["as_of"]), _received_by("line_items", values["as_of"])
        )
    for t in ("t1", "t2"):
        if t in values:
            fragments[f"rules_{t}"] = _rules(
                f"{t}_", _received_by("invoices", values[t]), _received_by("line_items", values[t])
            )
    return Template(text).substitute({**values, **fragments})
