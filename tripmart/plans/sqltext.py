"""Assembly of expected SQL (DuckDB dialect) from named common table expressions."""

from __future__ import annotations


def with_views(views: list[tuple[str, str]], body: str) -> str:
    """`WITH name AS (sql), ... body`, in the given order (each view may use earlier ones)."""
    body = body.strip()
    if not views:
        return body + "\n"
    parts = [f"{name} AS (\n{sql.strip()}\n)" for name, sql in views]
    if body[:5].upper() == "WITH ":
        # The body's own views follow the shared ones in the same WITH list.
        return "WITH " + ",\n".join(parts) + ",\n" + body[5:] + "\n"
    return "WITH " + ",\n".join(parts) + "\n" + body + "\n"
