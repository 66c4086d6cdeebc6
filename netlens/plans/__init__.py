"""Jobs: one function per query, ``job(spark, root, **params) -> DataFrame``.

``root`` is the folder holding the landed tables as ``<name>.parquet``.
"""

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def sql_text(name: str) -> str:
    """DuckDB SQL stating what the query ``name`` returns (the file beside its job)."""
    text = (_HERE / f"{name}.sql").read_text()
    # ``{{other}}`` stands for the whole SQL of another query, used as a subquery.
    while "{{" in text:
        start = text.index("{{")
        end = text.index("}}", start)
        inner = sql_text(text[start + 2:end].strip())
        text = text[:start] + inner + text[end + 2:]
    return text


def sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
