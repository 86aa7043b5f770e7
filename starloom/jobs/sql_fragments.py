"""Shared pieces of the reference SQL (DuckDB dialect) used by the job tests.

``trim(x, ' ')`` is used instead of ``trim(x)``, which in DuckDB also strips
no-break spaces; every output column is cast to the job's type.
"""

# The staged main delivery: records of listed main files, numbered by (load_seq, line_no).
STAGED_CTE = """staged AS (
  SELECT row_number() OVER (ORDER BY f.load_seq, r.line_no) AS row_id, r.*
  FROM feed_rows r JOIN feed_files f ON f.file_name = r.source_file
  WHERE f.batch = 'main'
)"""


def clean(c: str) -> str:
    """SQL for clean(c): trim outer spaces, '' becomes NULL."""
    return f"nullif(trim({c}, ' '), '')"


def store_key_text_sql(prefix: str = "") -> str:
    """SQL for the store key text; NULL name or location is skipped, other parts count NULL as ''."""
    parts = [f"trim({prefix}store_name, ' ')", f"trim({prefix}store_location, ' ')"] + [
        f"coalesce(trim({prefix}{c}, ' '), '')"
        for c in ("store_city", "store_state", "store_country", "store_phone", "store_email")
    ]
    return f"concat_ws(chr(30), {', '.join(parts)})"


def store_key_sql(prefix: str = "") -> str:
    """SQL for the store hash key."""
    return f"md5({store_key_text_sql(prefix)})"


def supplier_key_sql(prefix: str = "") -> str:
    """SQL for the supplier hash key; every part counts NULL as ''."""
    parts = [
        f"coalesce(trim({prefix}{c}, ' '), '')"
        for c in ("supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
                  "supplier_address", "supplier_city", "supplier_country")
    ]
    return f"md5(concat_ws(chr(30), {', '.join(parts)}))"


def mdy(c: str) -> str:
    """SQL for a month/day/year text parsed to DATE."""
    return f"CAST(strptime(trim({c}, ' '), '%m/%d/%Y') AS DATE)"


def with_staged(select: str) -> str:
    """Reference SQL over the staged rows only."""
    return f"WITH {STAGED_CTE}\n{select}"
