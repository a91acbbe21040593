"""Reference SQL (DuckDB dialect) stating what each query returns.

The files are plain SQL over the tables registered as views under their own
names. They are an independent statement of the results, used by the tests to
check the Spark plans. `{enriched}` in a file stands for the common table
expressions of enriched_listens.sql (`enriched` over all listens) and
`{accepted_enriched}` for the same over the listens of accepted files only.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The reference SQL of query `name`, with shared fragments filled in."""
    text = _read(name)
    if "{enriched}" in text:
        text = text.replace("{enriched}", _read("enriched_listens").format(listens="listens"))
    if "{accepted_enriched}" in text:
        text = text.replace(
            "{accepted_enriched}", _read("enriched_listens").format(listens="accepted_listens")
        )
    return text


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in ("enriched_listens",))
