"""SQL statements that restate the models over the raw tables.

Each statement lives in a ``sql/<query>.sql`` file beside the code it restates
and reads the raw tables by name (``song_files``, ``listen_log``, ``arrivals``,
``airport_codes``, ``city_demographics``, ``state_temperature``). A first line
``-- with: a, b`` names shared common table expressions from ``sql/common/``
that are placed before it, in that order. The statements are written for DuckDB
and serve as an independent check of the Spark plans.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("starmart.plans.music", "starmart.plans.states", "starmart.plans")


def _read(package: str, *parts: str) -> str:
    return resources.files(package).joinpath("sql", *parts).read_text(encoding="utf-8")


def statement(package: str, name: str) -> str:
    body = _read(package, f"{name}.sql")
    first, _, rest = body.partition("\n")
    if not first.startswith("-- with:"):
        return body
    ctes = [c.strip() for c in first[len("-- with:"):].split(",") if c.strip()]
    parts = [f"{c} AS (\n{_read(package, 'common', c + '.sql').strip()}\n)" for c in ctes]
    return "WITH " + ",\n".join(parts) + "\n" + rest


def oracle_statements() -> dict[str, str]:
    """Query name -> SQL, for every statement file of every model package."""
    out = {}
    for package in PACKAGES:
        folder = resources.files(package).joinpath("sql")
        if not folder.is_dir():
            continue
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                name = entry.name[:-4]
                out[name] = statement(package, name)
    return out
