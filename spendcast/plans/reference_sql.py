"""Reference SQL, one file per report in ``sql/``, stating in plain SQL what the report returns.

The statements read the tables as views named after them. They serve as independent checks of
the Spark jobs on an embedded SQL engine. A file whose first line is ``-- uses: NAME`` continues
the common table expressions of ``sql/fragments/NAME.sql`` (``-- uses: A, B`` joins several, the
first opening the ``WITH`` list and the others continuing it): it starts either with ``SELECT``
or with ``, more AS (...)``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
USES = "-- uses: "


def _compose(text: str) -> str:
    first = text.splitlines()[0] if text else ""
    if not first.startswith(USES):
        return text
    names = [n.strip() for n in first[len(USES):].split(",")]
    fragments = [(SQL_DIR / "fragments" / f"{n}.sql").read_text() for n in names]
    return "\n".join(fragments) + "\n" + text


def reference_sql() -> dict[str, str]:
    """Report name to SQL text, for every report that has a reference statement."""
    return {p.stem: _compose(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
