"""Reference SQL (DuckDB dialect) stating what some jobs return, over the source tables
registered as views under their own names.  Tests compare the Spark jobs with these."""

from __future__ import annotations

import re
from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


# Shared building blocks a statement may embed as {{plan}} or {{report}}.
REPORT_RANK = """
SELECT *, row_number() OVER (
  ORDER BY CASE priority WHEN 'stockout' THEN 1 WHEN 'critical_before_lead_time' THEN 2
                         WHEN 'below_safety' THEN 3 WHEN 'replenish' THEN 4
                         WHEN 'overstock_aging' THEN 5 WHEN 'no_recent_sales' THEN 6
                         WHEN 'no_signal' THEN 7 ELSE 8 END,
           recommended_qty DESC, sales_qty DESC, sku_no)::BIGINT AS plan_rank
FROM ({plan}) AS p
WHERE recommended_qty > 0 OR priority <> 'healthy'
"""


def _body(name: str, params: dict[str, str] | None = None) -> str:
    """Statement text without comments; ``${key|default}`` takes ``params[key]`` or the default."""
    text = _read(name).strip().rstrip(";")
    text = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    values = params or {}
    return re.sub(r"\$\{(\w+)\|([^}]*)\}", lambda m: values.get(m.group(1), m.group(2)), text)


def _embed(match: "re.Match[str]") -> str:
    name, _, args = match.group(1).partition(":")
    params = dict(kv.split("=", 1) for kv in args.split(";") if kv) if args else {}
    return _body(name, params)


def load(name: str) -> str:
    """The statement for ``name``; ``{{other}}`` embeds statement ``other`` as a subquery body
    and ``{{report}}`` the ranked report rows."""
    text = _read(name)
    if "{{report}}" in text:
        text = text.replace("{{report}}", REPORT_RANK.format(plan=_body("replenishment_plan")))
    text = "\n".join(line for line in text.splitlines() if not line.startswith("--")) if "{{" in text else text
    while "{{" in text:
        text = re.sub(r"\{\{([^{}]+)\}\}", _embed, text)
    return re.sub(r"\$\{(\w+)\|([^}]*)\}", lambda m: m.group(2), text)
