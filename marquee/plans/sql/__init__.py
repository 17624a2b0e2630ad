"""Plain SQL statements (DuckDB dialect) stating what several queries return.

Each ``<name>.sql`` file holds one SELECT over the raw tables registered as
views under their own names.  A first line ``-- uses: a, b`` names other
statements it reads as common table expressions; :func:`statement` inlines
them, so every returned statement is self-contained.  A line
``-- with: key = expression`` sets ``{key}`` in the statement and everything
it uses (e.g. how the feed is split into deliveries).  The tests run these
statements in DuckDB and compare them with the Spark queries.
"""

from __future__ import annotations

from functools import cache
from importlib import resources


@cache
def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _header(name: str, tag: str) -> list[str]:
    return [line[len(tag):].strip() for line in _text(name).splitlines()
            if line.startswith(tag)]


def _uses(name: str) -> list[str]:
    return [u.strip() for h in _header(name, "-- uses:") for u in h.split(",") if u.strip()]


def _params(name: str) -> dict[str, str]:
    out = {}
    for h in _header(name, "-- with:"):
        key, _, value = h.partition("=")
        out[key.strip()] = value.strip()
    return out


def _order(name: str, seen: list[str]) -> None:
    for dep in _uses(name):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def _body(name: str, params: dict[str, str]) -> str:
    lines = [line for line in _text(name).splitlines()
             if not line.startswith(("-- uses:", "-- with:"))]
    body = "\n".join(lines).strip().rstrip(";")
    for key, value in params.items():
        body = body.replace("{" + key + "}", value)
    return body


def statement(name: str) -> str:
    """The self-contained SQL statement for ``name``."""
    deps: list[str] = []
    _order(name, deps)
    params = _params(name)
    if not deps:
        return _body(name, params)
    ctes = ",\n".join(f"{d} AS (\n{_body(d, params)}\n)" for d in deps)
    body = _body(name, params)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of all statements shipped with the package."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
