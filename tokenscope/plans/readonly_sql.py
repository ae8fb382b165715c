"""Caller-written, read-only ``SELECT`` statements over the event and employee tables.

The text is checked before Spark sees it, because ``spark.sql`` runs commands eagerly. Refused:
empty text; anything not starting with ``SELECT`` after comments (so ``WITH`` too); more than one
statement; the JVM-calling functions ``reflect``, ``try_reflect`` and ``java_method``, also in
backticks; names built by ``IDENTIFIER``; and scripts (``TRANSFORM``, ``MAP`` or ``REDUCE`` with
``USING 'command'``), at any depth. Comments and quoted text are skipped by the check and reach Spark
unchanged. Direct file queries
(``parquet.`/path` ``) are disabled while the statement is analysed. These checks prevent
accidents; they are not a security boundary. The dialect is Spark SQL, and parameters are bound by
name (``:name``) through ``args``.
"""

from __future__ import annotations

import re
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Functions that call into the JVM, and the clause that can name them by a text.
REFUSED_FUNCTIONS = ("reflect", "try_reflect", "java_method", "identifier")

_REFUSED = re.compile(r"\b(" + "|".join(REFUSED_FUNCTIONS) + r")\s*\(", re.IGNORECASE)
# A join lists its columns in parentheses after USING; only a script has a text there.
_SCRIPT = re.compile(r"\busing\s*r?''", re.IGNORECASE)
# Quoted text and comments, whichever starts first.
_SKIPPED = re.compile(
    r"""('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`)|--[^\n]*|/\*.*?\*/""", re.DOTALL)


class RefusedStatement(ValueError):
    """The statement is not a single read-only SELECT."""


def _stand_in(match: re.Match) -> str:
    """What the check reads in place of quoted text or a comment: a plain name in backticks stays."""
    quoted = match.group(1) or " "
    if re.fullmatch(r"`\w+`", quoted):
        return quoted[1:-1]
    return "''" if match.group(1) else " "


def check_select(sql: str | None) -> None:
    """Raises ``RefusedStatement`` unless the text is a single read-only SELECT."""
    text = _SKIPPED.sub(_stand_in, sql or "").strip().rstrip("; \t\r\n")
    if not text:
        raise RefusedStatement("empty statement")
    if ";" in text:
        raise RefusedStatement("only one statement is allowed")
    if not re.match(r"(?i)select\b", text):
        raise RefusedStatement("only SELECT statements are allowed")
    found = _REFUSED.search(text)
    if found:
        raise RefusedStatement(f"refused function: {found.group(1)}")
    if _SCRIPT.search(text):
        raise RefusedStatement("scripts are not allowed")


def run_select(
    spark: SparkSession, tables: dict[str, DataFrame], sql: str, args: dict[str, Any] | None = None
) -> DataFrame:
    """Runs one checked ``SELECT`` with ``tables`` visible under their names; returns a lazy DataFrame."""
    check_select(sql)
    for name, df in tables.items():
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
            raise ValueError(f"bad table name {name!r}")
        df.createOrReplaceTempView(name)
    previous = spark.conf.get("spark.sql.runSQLOnFiles", "true")
    spark.conf.set("spark.sql.runSQLOnFiles", "false")
    try:
        return spark.sql(sql, args=args or {})
    finally:
        spark.conf.set("spark.sql.runSQLOnFiles", previous)


# A worked example: tokens of matched employees per practice above a bound token count.
PRACTICE_TOKENS_SELECT = """
SELECT p.practice, count(*) AS events, sum(e.total_tokens) AS tokens
FROM events e JOIN employees p ON e.user_email = p.email
WHERE e.total_tokens >= :min_tokens
GROUP BY p.practice
"""

PRACTICE_TOKENS_SQL = """
SELECT p.practice, count(*) AS events, CAST(sum(e.total_tokens) AS BIGINT) AS tokens
FROM events e JOIN employees p ON e.user_email = p.email
WHERE e.total_tokens >= 1
GROUP BY p.practice
"""
