"""Reference SQL for checking the jobs against an independent engine.

The ``.sql`` files beside the plan modules state, in plain SQL over views
named after the raw feeds, what several jobs must return.  A file may read
the result of another file by its name; ``reference_sql`` inlines those as
common table expressions so every statement is self-contained.
"""

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans"

# Jobs whose reference SQL is checked with a tolerance only: pair distances
# near the 50 m limit may fall either side, and trigonometry may differ in
# the last bit between engines.
INEXACT = {"nearby_facility_pairs"}


@lru_cache(maxsize=1)
def _fragments() -> dict:
    return {p.stem: p.read_text(encoding="utf-8").strip().rstrip(";") for p in sorted(SQL_DIR.glob("*.sql"))}


def _strip_comments(sql: str) -> str:
    return re.sub(r"--[^\n]*", "", sql)


def _dependencies(name: str, fragments: dict) -> list:
    """Names ``name`` reads from, directly or transitively, in dependency order."""
    order, seen = [], set()

    def visit(n):
        body = _strip_comments(fragments[n])
        for other in fragments:
            if other != n and other not in seen and re.search(rf"\b{re.escape(other)}\b", body):
                seen.add(other)
                visit(other)
                order.append(other)

    visit(name)
    return order


def compose(name: str) -> str:
    """A self-contained statement for fragment ``name``."""
    fragments = _fragments()
    deps = _dependencies(name, fragments)
    body = fragments[name]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{fragments[d]}\n)" for d in deps)
    if _strip_comments(body).lstrip().upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n) AS result"
    return f"WITH {ctes}\n{body}"


def reference_sql(names=None, exact_only: bool = False) -> dict:
    """Self-contained SQL per job name (all jobs that have a reference file;
    ``exact_only`` leaves out those compared with a tolerance)."""
    from safeplay import jobs

    fragments = _fragments()
    wanted = names or [n for n in fragments if callable(getattr(jobs, n, None))]
    return {n: compose(n) for n in wanted if not (exact_only and n in INEXACT)}
