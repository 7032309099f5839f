"""DuckDB statements that state what a job returns, for comparison in tests.

Each statement lives in ``<name>.sql`` beside the job code and reads the
landed tables by name.  A statement may build on others: a first line
``-- uses: a, b`` makes ``a`` and ``b`` available as named subqueries.
"""

from __future__ import annotations

from importlib import resources

_USES = "-- uses:"


def _text(name: str) -> str:
    return (resources.files("equiscan.plans") / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith(_USES):
        return []
    return [d.strip() for d in first[len(_USES):].split(",") if d.strip()]


def _order(name: str, seen: list[str]) -> None:
    for dep in _uses(_text(name)):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def statement(name: str) -> str:
    """The self-contained statement for ``name`` with its dependencies inlined."""
    deps: list[str] = []
    _order(name, deps)
    body = _text(name)
    if not deps:
        return body
    parts = [f"{d} AS (\n{_text(d)}\n)" for d in deps]
    return "WITH " + ",\n".join(parts) + f",\n__result AS (\n{body}\n)\nSELECT * FROM __result"


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("equiscan.plans").iterdir()
                  if p.name.endswith(".sql"))
