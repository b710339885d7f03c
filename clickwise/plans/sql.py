"""Reference SQL fragments shared by the queries' reference SQL.

The reference SQL states what a query returns in plain SQL over the tables
(registered as views under their names), in the DuckDB dialect, and serves as
an independent check in the tests.
"""

# Normalized operating system: full lower-casing (U+0130 lower-cases to 'i' plus
# U+0307, which DuckDB's simple case mapping drops) and the whole-value aliases.
OS_SQL = """CASE lower(replace({c}, '\u0130', 'i\u0307'))
    WHEN 'black berry' THEN 'blackberry' WHEN 'i os' THEN 'ios'
    WHEN 'windowsmobile' THEN 'windows mobile' WHEN 'windowsphone' THEN 'windows phone'
    WHEN 'windows phone os' THEN 'windows phone' WHEN 'windosphoneos' THEN 'windows phone'
    ELSE lower(replace({c}, '\u0130', 'i\u0307')) END"""

HOUR_SQL = "((({c} % 86400) + 86400) % 86400) // 3600"

DAYPART_SQL = """CASE WHEN {c} IS NULL THEN NULL
    WHEN """ + HOUR_SQL + """ >= 4 AND """ + HOUR_SQL + """ < 12 THEN 'morning'
    WHEN """ + HOUR_SQL + """ >= 12 AND """ + HOUR_SQL + """ < 20 THEN 'afternoon'
    ELSE 'night' END"""

SIZE_SQL = """CASE WHEN {c} IS NULL THEN NULL ELSE '[' || array_to_string(
    list_transform({c}, lambda x: coalesce(CAST(x AS VARCHAR), 'null')), ', ') || ']' END"""

QUARTILES_SQL = """SELECT count(*) AS n,
    quantile_disc(bidfloor, 0.25) AS q1, quantile_disc(bidfloor, 0.5) AS q2,
    quantile_disc(bidfloor, 0.75) AS q3
  FROM {src} WHERE bidfloor IS NOT NULL AND NOT isnan(bidfloor)"""

BUCKET_SQL = """CASE WHEN isnan({c}) THEN 'undefined' WHEN {c} < q.q1 THEN 'low'
    WHEN {c} < q.q2 THEN 'medium' WHEN {c} < q.q3 THEN 'high'
    WHEN {c} >= q.q3 THEN 'very high' END"""


def os_sql(c: str) -> str:
    return OS_SQL.format(c=c)


def daypart_sql(c: str) -> str:
    return DAYPART_SQL.format(c=c)


def size_sql(c: str) -> str:
    return SIZE_SQL.format(c=c)


def bucket_sql(c: str) -> str:
    return BUCKET_SQL.format(c=c)


def clean_sql(src: str = "impressions", quartiles: str | None = None, extra: str = "") -> str:
    """SELECT producing cleaned impressions from ``src``.

    ``quartiles`` is a relation with columns q1, q2, q3 (one row); by default the
    exact quartiles of ``src`` itself.
    """
    q = quartiles or "(" + QUARTILES_SQL.format(src=src) + ")"
    return f"""SELECT {extra}
    t.impid AS impid,
    CAST(t.label AS INTEGER) AS label,
    t.timestamp AS timestamp,
    coalesce({bucket_sql('t.bidfloor')}, 'noBidfloor') AS bidfloor,
    coalesce({os_sql('t.os')}, 'noOs') AS os,
    coalesce({size_sql('t.size')}, 'noSize') AS size,
    coalesce(t.interests, 'noInterests') AS interests,
    coalesce(t.appOrSite, 'noAppOrSite') AS appOrSite,
    coalesce(t.exchange, 'noExchange') AS exchange,
    coalesce(t.media, 'noMedia') AS media,
    coalesce(t.type, 'noType') AS type,
    coalesce(t.publisher, 'noPublisher') AS publisher,
    coalesce(t.network, 'noNetwork') AS network,
    coalesce(t.city, 'noCity') AS city,
    coalesce(t."user", 'noUser') AS "user",
    coalesce({daypart_sql('t.timestamp')}, 'noTimestamp_disc') AS timestamp_disc
  FROM {src} t CROSS JOIN {q} q"""
