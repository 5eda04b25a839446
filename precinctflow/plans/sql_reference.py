"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state exactly.

Each constant is a complete query over the raw tables, registered as views
under their table names.  They state the cleaning rules and their values a
second time, so that the tests can check the Spark jobs against them.
Layer tables appear as common table expressions built from shared pieces.
"""

from __future__ import annotations

from precinctflow.schemas import (
    SHOOTING_CATEGORICAL,
    SILVER_SHOOTING_COLUMNS,
    SILVER_STOP_COLUMNS,
    STOP_NULLED_COLUMNS,
)

# The expected values, stated apart from `precinctflow.rules`, so that a wrong value there shows.
AGE_CATEGORIES = [
    (0.0, 18.0, "<18", 1), (18.0, 25.0, "18-24", 2), (25.0, 45.0, "25-44", 3), (45.0, 65.0, "45-64", 4),
    (65.0, float("inf"), "65+", 5),
]
BOROUGHS = ["MANHATTAN", "BRONX", "BROOKLYN", "QUEENS", "STATEN ISLAND"]
COMPLAINT_YEAR_RANGE = (1678, 2261)
EXPLORE_NA_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-nan", "#N/A", "<NA>"]
OFFENSE_RENAMES = {
    "MURDER & NON-NEGL. MANSLAUGHTER": "MURDER", "GRAND LARCENY OF MOTOR VEHICLE": "GRAND LARCENY",
    "FELONY ASSAULT": "ASSAULT", "ASSAULT 3 & RELATED OFFENSES": "ASSAULT",
    "PROSTITUTION & RELATED OFFENSES": "PROSTITUTION", "UNLAWFUL POSS. WEAP. ON SCHOOL": "POSSESSION OF WEAPONS",
    "DANGEROUS WEAPONS": "POSSESSION OF WEAPONS", "FELONY SEX CRIMES": "SEX CRIMES",
    "HOMICIDE-NEGLIGENT,UNCLASSIFIE": "HOMICIDE", "HOMICIDE-NEGLIGENT-VEHICLE": "HOMICIDE",
    "KIDNAPPING & RELATED OFFENSES": "KIDNAPPING", "HARRASSMENT 2": "HARRASSMENT",
    "OFF. AGNST PUB ORD SENSBLTY &": "OFFENSES AGAINST PUBLIC ORDER/ADMINISTRATION",
}
OFFENSES_KEPT = [
    "RAPE", "GRAND LARCENY", "ASSAULT", "ROBBERY", "POSSESSION OF WEAPONS", "MURDER", "BURGLARY", "SEX CRIMES",
    "DANGEROUS DRUGS", "KIDNAPPING", "PROSTITUTION", "HARRASSMENT", "HOMICIDE", "OFFENSES RELATED TO CHILDREN",
    "OFFENSES AGAINST PUBLIC ORDER/ADMINISTRATION",
]
PATROL_BOROUGH_CODES = {
    "PBBX": "BRONX", "PBSI": "STATEN ISLAND", "PBMN": "MANHATTAN", "PBMS": "MANHATTAN", "PBBN": "BROOKLYN",
    "PBBS": "BROOKLYN", "PBQS": "QUEENS", "PBQN": "QUEENS",
}
PRECINCT_RANGES = [
    (1, 35, "MANHATTAN"), (40, 53, "BRONX"), (60, 95, "BROOKLYN"), (100, 116, "QUEENS"), (120, 124, "STATEN ISLAND"),
]
SEX_LABELS = {"M": "MALE", "F": "FEMALE"}
SHOOTING_BAD_AGE_GROUPS = ["224", "1020", "940", "1022"]
SHOOTING_NULL_TOKENS = ["(null)", "Nan", "NONE", "nan", "U", "UNKNOWN"]
SHOOTING_RACE_LABELS = {"ASIAN / PACIFIC ISLANDER": "ASIAN/PACIFIC ISLANDER"}
STOP_BOROUGH_CODES = {
    "PBBX": "BRONX", "PBSI": "STATEN ISLAND", "PBMN": "MANHATTAN", "PBMS": "MANHATTAN", "PBBN": "BROOKLYN",
    "PBBS": "BROOKLYN", "PBQS": "QUEENS", "PBQN": "QUEENS", "STATEN IS": "STATEN ISLAND",
}
STOP_NULL_TOKENS = ["(null)", "NaN", "(", "NULL", "(nu", "#N/A"]
STOP_RACE_LABELS = {
    "ASIAN / PACIFIC ISLANDER": "ASIAN/PACIFIC ISLANDER", "ASIAN/PAC.ISL": "ASIAN/PACIFIC ISLANDER",
    "AMER IND": "AMERICAN INDIAN/ALASKAN NATIVE", "AMERICAN INDIAN/ALASKAN N": "AMERICAN INDIAN/ALASKAN NATIVE",
    "MIDDLE EASTERN/SOUTHWEST": "MIDDLE EASTERN/SOUTHWEST ASIAN",
}
SUBJECT_RACE_LABELS = {"ASIAN": "ASIAN/PACIFIC ISLANDER", "AMER INDIAN": "AMERICAN INDIAN/ALASKAN NATIVE"}
TITLE_BOROUGH_CODES = {
    "PBBX": "Bronx", "PBSI": "Staten Island", "PBMN": "Manhattan", "PBMS": "Manhattan", "PBBN": "Brooklyn",
    "PBBS": "Brooklyn", "PBQS": "Queens", "PBQN": "Queens",
}
WEAPON_LABELS = ["Displayed Weapon", "Impact Weapon", "Cutting Instrument", "Firearm"]


def _q(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _in(values) -> str:
    return "(" + ", ".join(_q(v) for v in values) + ")"


def _map(expr: str, mapping: dict[str, str], keep: bool = True) -> str:
    whens = " ".join(f"WHEN {expr} = {_q(k)} THEN {_q(v)}" for k, v in mapping.items())
    return f"CASE {whens} ELSE {expr if keep else 'NULL'} END"


def _null_if_in(expr: str, tokens) -> str:
    return f"CASE WHEN {expr} IN {_in(tokens)} THEN NULL ELSE {expr} END"


def _int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+') THEN try_cast(trim({expr}) AS INTEGER) END"


def _num(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match(trim({expr}), '{pattern}') THEN try_cast(trim({expr}) AS DOUBLE) END"


def _us_date(expr: str) -> str:
    return f"CAST(try_strptime({expr}, '%m/%d/%Y') AS DATE)"


def _any_date(expr: str) -> str:
    return f"COALESCE({_us_date(expr)}, CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE))"


def _stop_col(c: str) -> str:
    v = _map(c, STOP_BOROUGH_CODES) if c in ("stop_location_boro_name", "stop_location_patrol_boro_name") else c
    v = _null_if_in(v, STOP_NULL_TOKENS)
    if c == "year2":
        v = f"CASE WHEN ({v}) = '2017.00' THEN '2017' ELSE ({v}) END"
    elif c == "suspect_race_description":
        v = _map(f"({v})", STOP_RACE_LABELS)
    elif c == "stop_location_precinct":
        v = _int(f"({v})")
    return v


_STOP_KEEP = (
    f"{_map('stop_location_boro_name', STOP_BOROUGH_CODES)} IN {_in(BOROUGHS)} AND "
    f"{_map('stop_location_patrol_boro_name', STOP_BOROUGH_CODES)} IN {_in(BOROUGHS)}"
)

SILVER_STOPS_SQL = (
    f"SELECT {_any_date('stop_frisk_date')} AS stop_frisk_date, stop_frisk_time, "
    + ", ".join(f"{_stop_col(c)} AS {c}" for c in STOP_NULLED_COLUMNS)
    + f" FROM stop_reports WHERE {_STOP_KEEP}"
)


def _shoot_col(c: str) -> str:
    if c == "occur_date":
        return _us_date(c)
    v = _null_if_in(c, SHOOTING_NULL_TOKENS)
    if c in ("perp_age_group", "vic_age_group"):
        v = _null_if_in(f"({v})", SHOOTING_BAD_AGE_GROUPS)
    elif c in ("perp_race", "vic_race"):
        v = _map(f"({v})", SHOOTING_RACE_LABELS)
    elif c in ("perp_sex", "vic_sex"):
        v = _map(f"({v})", SEX_LABELS)
    elif c == "precinct":
        v = _int(f"({v})")
    return v


SILVER_SHOOTINGS_SQL = (
    "SELECT " + ", ".join(f"{_shoot_col(c)} AS {c}" for c in SILVER_SHOOTING_COLUMNS) + " FROM shooting_reports"
)

SILVER_FORCE_INCIDENTS_SQL = (
    f"SELECT tri_incident_number, forcetype, {_any_date('occurrence_date')} AS occurrence_date, "
    f"{_int('incident_pct')} AS incident_pct, {_map('patrol_borough', PATROL_BOROUGH_CODES)} AS patrol_borough "
    "FROM force_incident_reports WHERE patrol_borough IS NOT NULL"
)

SILVER_FORCE_SUBJECTS_SQL = (
    "SELECT tri_incident_number, age, CASE WHEN subject_gender = 'UNK' THEN NULL ELSE subject_gender END AS subject_gender, "
    f"{_map('subject_race', SUBJECT_RACE_LABELS)} AS subject_race, force_against_mos FROM force_subject_reports"
)

SILVER_PRECINCTS_SQL = "SELECT precinct, neighborhoods FROM precinct_areas"

GOLD_FORCE_COMBINED_SQL = (
    f"SELECT i.tri_incident_number, i.forcetype, i.occurrence_date, i.incident_pct, i.patrol_borough, "
    f"s.age, s.subject_gender, s.subject_race, s.force_against_mos "
    f"FROM ({SILVER_FORCE_INCIDENTS_SQL}) i JOIN ({SILVER_FORCE_SUBJECTS_SQL}) s "
    "ON i.tri_incident_number = s.tri_incident_number"
)


def _age_category() -> tuple[str, str]:
    x = _num("age")
    label = " ".join(
        f"WHEN {x} >= {lo} {'' if hi == float('inf') else f'AND {x} < {hi}'} THEN {_q(name)}"
        for lo, hi, name, _ in AGE_CATEGORIES
    )
    order = " ".join(
        f"WHEN {x} >= {lo} {'' if hi == float('inf') else f'AND {x} < {hi}'} THEN {rank}"
        for lo, hi, _, rank in AGE_CATEGORIES
    )
    return f"CASE {label} ELSE 'Unknown' END", f"CASE {order} ELSE 6 END"


_AGE_LABEL, _AGE_ORDER = _age_category()

FORCE_ENRICHED_SQL = (
    "SELECT g.tri_incident_number, g.forcetype, g.occurrence_date, g.incident_pct, g.patrol_borough, g.age, "
    "g.subject_gender, g.subject_race, "
    f"CASE WHEN g.force_against_mos IN {_in(WEAPON_LABELS)} THEN 'Weapons' ELSE g.force_against_mos END AS force_against_mos, "
    f"p.neighborhoods, {_AGE_LABEL.replace('age', 'g.age')} AS age_category, "
    f"CAST({_AGE_ORDER.replace('age', 'g.age')} AS INTEGER) AS age_category_order "
    f"FROM ({GOLD_FORCE_COMBINED_SQL}) g LEFT JOIN ({SILVER_PRECINCTS_SQL}) p ON g.incident_pct = p.precinct"
)


def _na(c: str) -> str:
    return _null_if_in(c, EXPLORE_NA_TOKENS)


_EXPLORE_INCIDENTS = (
    f"SELECT {_na('tri_incident_number')} AS tri_incident_number, {_na('forcetype')} AS forcetype, "
    f"{_na('occurrence_date')} AS occurrence_date, {_na('incident_pct')} AS incident_pct, "
    f"{_na('patrol_borough')} AS patrol_borough, {_na('basisforencounter')} AS basisforencounter, "
    f"{_na('yearmonthshort')} AS yearmonthshort FROM force_incident_reports"
)
_EXPLORE_SUBJECTS = (
    f"SELECT {_na('tri_incident_number')} AS tri_incident_number, {_num(_na('age'))} AS age, "
    f"{_na('subject_gender')} AS subject_gender, {_na('subject_race')} AS subject_race, "
    f"{_na('force_against_mos')} AS force_against_mos FROM force_subject_reports"
)

EXPLORE_FORCE_SQL = (
    f"WITH inc AS ({_EXPLORE_INCIDENTS}), sub AS ({_EXPLORE_SUBJECTS}), "
    "med AS (SELECT quantile_cont(age, 0.5) AS m FROM sub) "
    f"SELECT i.tri_incident_number, i.forcetype, {_any_date('i.occurrence_date')} AS occurrence_date, "
    f"{_int('i.incident_pct')} AS incident_pct, {_map('i.patrol_borough', TITLE_BOROUGH_CODES, keep=False)} AS patrol_borough, "
    "i.basisforencounter, COALESCE(s.age, (SELECT m FROM med)) AS age, s.subject_gender, s.subject_race, s.force_against_mos "
    "FROM inc i JOIN sub s ON i.tri_incident_number = s.tri_incident_number "
    "WHERE i.tri_incident_number IS NOT NULL AND i.forcetype IS NOT NULL AND i.occurrence_date IS NOT NULL "
    "AND i.incident_pct IS NOT NULL AND i.patrol_borough IS NOT NULL AND i.basisforencounter IS NOT NULL "
    "AND i.yearmonthshort IS NOT NULL"
)


def _title(expr: str) -> str:
    word = (
        "concat(regexp_extract(w, '^([^a-z]*)', 1), upper(regexp_extract(w, '^[^a-z]*([a-z])', 1)), "
        "regexp_extract(w, '^[^a-z]*[a-z](.*)$', 1))"
    )
    return f"array_to_string(list_transform(string_split(lower({expr}), ' '), lambda w: {word}), ' ')"


def _explore_null(expr: str) -> str:
    return f"CASE WHEN ({expr}) IN ('(null)', 'NaN') THEN NULL ELSE ({expr}) END"


_EXPLORE_TEXT = [
    "stop_id_anony",
    "stop_frisk_date",
    "stop_frisk_time",
    "stop_location_precinct",
    "suspect_sex",
    "suspect_race_description",
    "suspect_reported_age",
    "suspect_body_build_type",
    "frisked_flag",
    "searched_flag",
    "weapon_found_flag",
]

EXPLORE_STOPS_SQL = (
    "SELECT "
    + ", ".join(
        f"{_explore_null(c)} AS {c}" if c not in ("stop_location_boro_name", "stop_location_patrol_boro_name") else c
        for c in _EXPLORE_TEXT[:3]
    )
    + f", {_explore_null(_title('stop_location_boro_name'))} AS stop_location_boro_name"
    + f", {_map('stop_location_patrol_boro_name', TITLE_BOROUGH_CODES, keep=False)} AS stop_location_patrol_boro_name, "
    + ", ".join(f"{_explore_null(c)} AS {c}" for c in _EXPLORE_TEXT[3:])
    + ", CAST(CASE WHEN regexp_full_match(stop_frisk_time, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}') "
    "AND CAST(split_part(stop_frisk_time, ':', 1) AS INTEGER) < 24 "
    "THEN CAST(split_part(stop_frisk_time, ':', 1) AS INTEGER) END AS INTEGER) AS stop_frisk_hour "
    "FROM stop_reports"
)

_OFFENSE = _map("ofns_desc", OFFENSE_RENAMES)
_ANALYSED = (
    "WHERE addr_pct_cd IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL "
    f"AND ofns_desc IS DISTINCT FROM '(null)' AND {_OFFENSE} IN {_in(OFFENSES_KEPT)}"
)
COMPLAINTS_OFFENSE_CONFORM_SQL = (
    f"SELECT cmplnt_num, {_OFFENSE} AS ofns_desc FROM complaint_records "
    f"{_ANALYSED}"
)


def _complaint_date(expr: str) -> str:
    low, high = COMPLAINT_YEAR_RANGE
    d = _us_date(expr)
    return f"CASE WHEN year({d}) BETWEEN {low} AND {high} THEN {d} END"


_RANGE_LABEL = "CASE " + " ".join(
    f"WHEN addr_pct_cd >= {lo} AND addr_pct_cd < {hi} THEN {_q(name)}" for lo, hi, name in PRECINCT_RANGES
) + " ELSE '(null)' END"

# Silver complaints without the demographic columns (which are drawn at random).
_COMPLAINTS_FIXED = (
    f"SELECT cmplnt_num, CAST(addr_pct_cd AS INTEGER) AS addr_pct_cd, latitude, longitude, "
    f"{_complaint_date('cmplnt_fr_dt')} AS cmplnt_fr_dt, "
    "CASE WHEN regexp_full_match(cmplnt_fr_tm, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN cmplnt_fr_tm END AS cmplnt_fr_tm, "
    f"{_complaint_date('rpt_dt')} AS rpt_dt, "
    f"CASE WHEN boro_nm = '(null)' THEN {_RANGE_LABEL} ELSE boro_nm END AS boro_nm, "
    f"{_OFFENSE} AS ofns_desc FROM complaint_records "
    f"{_ANALYSED}"
)


def _with(body: str, **ctes: str) -> str:
    head = ", ".join(f"{k} AS ({v})" for k, v in ctes.items())
    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {head}, {body[5:]}"
    return f"WITH {head} {body}"


def _ranked(table: str, col: str) -> str:
    return (
        f"SELECT {col}, count(*) AS count, CAST(row_number() OVER (ORDER BY count(*) DESC, {col}) AS INTEGER) AS rank "
        f"FROM {table} WHERE {col} IS NOT NULL GROUP BY {col}"
    )


def _share(table: str, col: str) -> str:
    return (
        f"SELECT {col}, count(*) AS count, count(*) * 100.0 / sum(count(*)) OVER () AS percent "
        f"FROM {table} WHERE {col} IS NOT NULL GROUP BY {col}"
    )


def _top(table: str, group: str, key: str, k: int, largest: bool, count_name: str = "count", short: bool = False) -> str:
    direction = "DESC" if largest else "ASC"
    short_col = f"trim(split_part({key}, '/', 1), ' \t\n\r') AS short_neighborhood, " if short else ""
    return (
        f"SELECT {group}, {key}, {short_col}n AS {count_name}, CAST(r AS INTEGER) AS rank FROM ("
        f"SELECT {group}, {key}, count(*) AS n, row_number() OVER (PARTITION BY {group} ORDER BY count(*) {direction}, {key}) AS r "
        f"FROM {table} WHERE {group} IS NOT NULL AND {key} IS NOT NULL GROUP BY {group}, {key}) WHERE r <= {k}"
    )


def _pairs(table: str, x: str, hue: str) -> str:
    return (
        f"SELECT {x}, {hue}, count(*) AS count, sum(count(*)) OVER (PARTITION BY {x}) AS {x}_total "
        f"FROM {table} WHERE {x} IS NOT NULL AND {hue} IS NOT NULL GROUP BY {x}, {hue}"
    )


def _counts(table: str, cols: list[str]) -> str:
    cs = ", ".join(cols)
    cond = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return f"SELECT {cs}, count(*) AS count FROM {table} WHERE {cond} GROUP BY {cs}"


def _calendar(table: str, date: str, part: str, fn: str) -> str:
    return f"SELECT CAST({fn}({date}) AS INTEGER) AS {part}, count(*) AS count FROM {table} WHERE {date} IS NOT NULL GROUP BY 1"


def _histogram(table: str, col: str, bins: int) -> str:
    return f"""
WITH v AS (SELECT CAST({col} AS DOUBLE) AS x FROM {table} WHERE {col} IS NOT NULL),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi, count(*) AS n FROM v),
bins AS (SELECT range AS i FROM range(0, {bins})),
c AS (SELECT LEAST(CAST(floor((x - lo) * ({bins} / (hi - lo))) AS INTEGER), {bins - 1}) AS i, count(*) AS n
      FROM v, b GROUP BY 1)
SELECT CAST(bins.i + 1 AS INTEGER) AS bin, lo + bins.i * (hi - lo) / {bins} AS lo,
       CASE WHEN bins.i + 1 = {bins} THEN hi ELSE lo + (bins.i + 1) * (hi - lo) / {bins} END AS hi,
       COALESCE(c.n, 0) AS count
FROM bins CROSS JOIN b LEFT JOIN c ON c.i = bins.i WHERE b.n > 0
"""


_FORCE = {"force": GOLD_FORCE_COMBINED_SQL}
_ENRICHED = {"enriched": FORCE_ENRICHED_SQL}
_WEAPONS = {"enriched": FORCE_ENRICHED_SQL, "weapons": "SELECT * FROM enriched WHERE force_against_mos = 'Weapons'"}
_EXPLORE = {"explore": EXPLORE_FORCE_SQL}
_STOPS_X = {"xs": EXPLORE_STOPS_SQL}
_COMPLAINTS = {"sc": _COMPLAINTS_FIXED}


def _link(left_sql: str, lk: str, rk: str) -> str:
    return f"SELECT l.*, r.* FROM ({left_sql}) l JOIN ({SILVER_STOPS_SQL}) r ON l.{lk} = r.{rk}"


def _count_pair(left_sql: str, lk: str, rk: str, key: str, ln: str, rn: str) -> str:
    return (
        f"SELECT l.k AS {key}, l.n AS {ln}, r.n AS {rn} FROM "
        f"(SELECT {lk} AS k, count(*) AS n FROM ({left_sql}) WHERE {lk} IS NOT NULL GROUP BY 1) l JOIN "
        f"(SELECT {rk} AS k, count(*) AS n FROM ({SILVER_STOPS_SQL}) WHERE {rk} IS NOT NULL GROUP BY 1) r ON l.k = r.k"
    )


def _cardinality() -> str:
    parts = []
    for name, side, lk, rk in [
        ("shootings_stops_date", SILVER_SHOOTINGS_SQL, "occur_date", "stop_frisk_date"),
        ("shootings_stops_borough", SILVER_SHOOTINGS_SQL, "boro", "stop_location_boro_name"),
        ("shootings_stops_precinct", SILVER_SHOOTINGS_SQL, "precinct", "stop_location_precinct"),
        ("force_stops_date", GOLD_FORCE_COMBINED_SQL, "occurrence_date", "stop_frisk_date"),
        ("force_stops_borough", GOLD_FORCE_COMBINED_SQL, "patrol_borough", "stop_location_patrol_boro_name"),
        ("force_stops_precinct", GOLD_FORCE_COMBINED_SQL, "incident_pct", "stop_location_precinct"),
    ]:
        parts.append(
            f"SELECT '{name}' AS join_name, (SELECT count(*) FROM ({side})) AS left_rows, "
            f"(SELECT count(*) FROM ({SILVER_STOPS_SQL})) AS right_rows, "
            f"CAST(COALESCE((SELECT sum({'l'}.n * r.n) FROM "
            f"(SELECT {lk} AS k, count(*) AS n FROM ({side}) WHERE {lk} IS NOT NULL GROUP BY 1) l JOIN "
            f"(SELECT {rk} AS k, count(*) AS n FROM ({SILVER_STOPS_SQL}) WHERE {rk} IS NOT NULL GROUP BY 1) r "
            "ON l.k = r.k), 0) AS BIGINT) AS output_rows"
        )
    return " UNION ALL ".join(parts)


_AUDIT = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls_before, "
    f"count(*) FILTER (WHERE {c} IN {_in(STOP_NULL_TOKENS)}) AS sentinel_hits, "
    f"count(*) FILTER (WHERE ({_stop_col(c)}) IS NULL) AS nulls_after, "
    "(SELECT count(*) FROM stop_reports) AS rows_in, count(*) AS rows_kept "
    f"FROM stop_reports WHERE {_STOP_KEEP}"
    for c in STOP_NULLED_COLUMNS
)

_REJECTED = (
    "SELECT 'stop_reports' AS table_name, _raw_id, "
    "CASE WHEN NOT bok AND NOT pok THEN 'both' WHEN NOT bok THEN 'boro_name' ELSE 'patrol_boro_name' END AS reason, "
    "CASE WHEN NOT bok THEN stop_location_boro_name ELSE stop_location_patrol_boro_name END AS raw_value FROM ("
    f"SELECT _raw_id, stop_location_boro_name, stop_location_patrol_boro_name, "
    f"COALESCE({_map('stop_location_boro_name', STOP_BOROUGH_CODES)} IN {_in(BOROUGHS)}, false) AS bok, "
    f"COALESCE({_map('stop_location_patrol_boro_name', STOP_BOROUGH_CODES)} IN {_in(BOROUGHS)}, false) AS pok "
    "FROM stop_reports) WHERE NOT (bok AND pok) "
    "UNION ALL SELECT 'force_incident_reports', _raw_id, 'patrol_borough_null', NULL "
    "FROM force_incident_reports WHERE patrol_borough IS NULL"
)

_DISTINCT_VALUES = _with(
    " UNION ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM s" for c in SHOOTING_CATEGORICAL),
    s=SILVER_SHOOTINGS_SQL,
)

_DISTINCT_COUNTS = _with(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_count FROM s"
        for c in SILVER_STOP_COLUMNS
    ),
    s=SILVER_STOPS_SQL,
)

_NUMERIC = ["suspect_reported_age", "suspect_height", "suspect_weight", "stop_duration_minutes", "observed_duration_minutes"]
_DESCRIBE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, "
    "quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max "
    f"FROM (SELECT {_num(c)} AS x FROM stop_reports)"
    for c in _NUMERIC
)

_VALUE_COUNTS = _with(
    "SELECT column_name, value, n AS count, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS rank "
    "FROM (SELECT column_name, value, count(*) AS n FROM ("
    + " UNION ALL ".join(
        [f"SELECT '{c}' AS column_name, {c} AS value FROM i" for c in ("forcetype", "patrol_borough")]
        + [f"SELECT '{c}' AS column_name, {c} AS value FROM s" for c in ("subject_gender", "subject_race", "force_against_mos")]
    )
    + ") GROUP BY 1, 2)",
    i=SILVER_FORCE_INCIDENTS_SQL,
    s=SILVER_FORCE_SUBJECTS_SQL,
)

_BOROUGH_COUNTS = (
    "SELECT stop_location_boro_name AS boro_name, stop_location_patrol_boro_name AS patrol_boro_name, count(*) AS count, "
    f"COALESCE({_map('stop_location_boro_name', STOP_BOROUGH_CODES)} IN {_in(BOROUGHS)}, false) AND "
    f"COALESCE({_map('stop_location_patrol_boro_name', STOP_BOROUGH_CODES)} IN {_in(BOROUGHS)}, false) AS would_keep "
    "FROM stop_reports GROUP BY 1, 2"
)

_BOX = _with(
    """SELECT subject_race, n, q1, med AS median, q3, q3 - q1 AS iqr,
       min(CASE WHEN age >= q1 - 1.5 * (q3 - q1) THEN age END) AS lower_whisker,
       max(CASE WHEN age <= q3 + 1.5 * (q3 - q1) THEN age END) AS upper_whisker,
       count(*) FILTER (WHERE age < q1 - 1.5 * (q3 - q1) OR age > q3 + 1.5 * (q3 - q1)) AS outlier_count
FROM v JOIN q USING (subject_race) GROUP BY subject_race, n, q1, med, q3""",
    e=EXPLORE_FORCE_SQL,
    v="SELECT subject_race, age FROM e WHERE subject_race IS NOT NULL AND age IS NOT NULL",
    q="SELECT subject_race, count(*) AS n, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS med, "
    "quantile_cont(age, 0.75) AS q3 FROM v GROUP BY 1",
)

_CROSSTAB = _with(
    "SELECT r.subject_race, f.force_against_mos, COALESCE(c.n, 0) AS count FROM "
    "(SELECT DISTINCT subject_race FROM v) r CROSS JOIN (SELECT DISTINCT force_against_mos FROM v) f "
    "LEFT JOIN (SELECT subject_race, force_against_mos, count(*) AS n FROM v GROUP BY 1, 2) c "
    "ON c.subject_race = r.subject_race AND c.force_against_mos = f.force_against_mos",
    e=EXPLORE_FORCE_SQL,
    v="SELECT subject_race, force_against_mos FROM e WHERE subject_race IS NOT NULL AND force_against_mos IS NOT NULL",
)

_AGE_LABELS = ["<18", "18-24", "25-44", "45-64", "65+", "Unknown"]
_DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _domain(table: str, col: str, values: list[str]) -> str:
    rows = ", ".join(f"({_q(v)}, {i + 1})" for i, v in enumerate(values))
    return (
        f"SELECT d.v AS value, CAST(d.o AS INTEGER) AS ord, count({table}.{col}) AS count FROM (VALUES {rows}) d(v, o) "
        f"LEFT JOIN {table} ON {table}.{col} = d.v GROUP BY d.v, d.o"
    )


_ACTIVITY = _with(
    """SELECT precinct, year, sum(a) AS stops, sum(b) AS shooting_victims, sum(c) AS force_rows, sum(d) AS complaints FROM (
  SELECT stop_location_precinct AS precinct, CAST(year(stop_frisk_date) AS INTEGER) AS year, 1 AS a, 0 AS b, 0 AS c, 0 AS d FROM st
  WHERE stop_location_precinct IS NOT NULL AND stop_frisk_date IS NOT NULL
  UNION ALL SELECT precinct, CAST(year(occur_date) AS INTEGER), 0, 1, 0, 0 FROM sh WHERE precinct IS NOT NULL AND occur_date IS NOT NULL
  UNION ALL SELECT incident_pct, CAST(year(occurrence_date) AS INTEGER), 0, 0, 1, 0 FROM fo
  WHERE incident_pct IS NOT NULL AND occurrence_date IS NOT NULL
  UNION ALL SELECT addr_pct_cd, CAST(year(cmplnt_fr_dt) AS INTEGER), 0, 0, 0, 1 FROM sc WHERE addr_pct_cd IS NOT NULL AND cmplnt_fr_dt IS NOT NULL
) GROUP BY 1, 2""",
    st=SILVER_STOPS_SQL,
    sh=SILVER_SHOOTINGS_SQL,
    fo=GOLD_FORCE_COMBINED_SQL,
    sc=_COMPLAINTS_FIXED,
)

_SUBJECTS_PER_INCIDENT = _with(
    "SELECT CAST(COALESCE(p.n, 0) AS INTEGER) AS subjects, count(*) AS incidents FROM "
    "(SELECT DISTINCT tri_incident_number FROM i WHERE tri_incident_number IS NOT NULL) d "
    "LEFT JOIN (SELECT tri_incident_number, count(*) AS n FROM s GROUP BY 1) p USING (tri_incident_number) GROUP BY 1",
    i=SILVER_FORCE_INCIDENTS_SQL,
    s=SILVER_FORCE_SUBJECTS_SQL,
)

_REPORT_DELAY = _with(
    "SELECT ofns_desc, count(*) AS n, avg(d) AS mean_days, quantile_cont(d, 0.5) AS median_days, "
    "quantile_cont(d, 0.9) AS p90_days, CAST(max(d) AS INTEGER) AS max_days FROM "
    "(SELECT ofns_desc, datediff('day', cmplnt_fr_dt, rpt_dt) AS d FROM sc "
    "WHERE cmplnt_fr_dt IS NOT NULL AND rpt_dt IS NOT NULL) GROUP BY 1",
    sc=_COMPLAINTS_FIXED,
)

# Compares every pair of incidents of an offense.
_NEAR_REPEATS = f"""
WITH i AS (
    SELECT *, row_number() OVER () AS id FROM (
        SELECT DISTINCT cmplnt_num, {_OFFENSE} AS ofns_desc, x_coord_cd AS x, y_coord_cd AS y, {_complaint_date("cmplnt_fr_dt")} AS d
        FROM complaint_records {_ANALYSED})
    WHERE x IS NOT NULL AND y IS NOT NULL AND d IS NOT NULL
), p AS (
    SELECT a.ofns_desc, (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 1000000 AS near, abs(a.d - b.d) <= 14 AS soon
    FROM i a JOIN i b ON a.ofns_desc = b.ofns_desc AND a.id < b.id
), c AS (
    SELECT ofns_desc, count(*) AS pairs, count(*) FILTER (near) AS near, count(*) FILTER (soon) AS soon,
        count(*) FILTER (near AND soon) AS near_soon FROM p GROUP BY ofns_desc
), r AS (
    SELECT ofns_desc, incidents, coalesce(near, 0) AS near_pairs, coalesce(soon, 0) AS soon_pairs,
        coalesce(near_soon, 0) AS near_soon_pairs, coalesce(CAST(near AS DOUBLE) * soon / pairs, 0) AS expected_pairs
    FROM (SELECT ofns_desc, count(*) AS incidents FROM i GROUP BY ofns_desc) LEFT JOIN c USING (ofns_desc)
)
SELECT *, CASE WHEN expected_pairs > 0 THEN near_soon_pairs / expected_pairs END AS ratio FROM r
"""

_PRECINCT_SHARE = _with(
    "SELECT stop_location_boro_name, stop_location_precinct, count(*) AS count, "
    "count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY stop_location_boro_name) AS percent, "
    "CAST(row_number() OVER (PARTITION BY stop_location_boro_name ORDER BY count(*) DESC, stop_location_precinct) AS INTEGER) AS rank "
    "FROM s WHERE stop_location_boro_name IS NOT NULL AND stop_location_precinct IS NOT NULL GROUP BY 1, 2",
    s=SILVER_STOPS_SQL,
)

REFERENCE_SQL: dict[str, str] = {
    "force_subjects_per_incident": _SUBJECTS_PER_INCIDENT,
    "complaints_report_delay": _REPORT_DELAY,
    "stops_precinct_share": _PRECINCT_SHARE,
    "near_repeat_complaints": _NEAR_REPEATS,
    "silver_precincts": SILVER_PRECINCTS_SQL,
    "silver_shootings": SILVER_SHOOTINGS_SQL,
    "silver_stops": SILVER_STOPS_SQL,
    "silver_force_incidents": SILVER_FORCE_INCIDENTS_SQL,
    "silver_force_subjects": SILVER_FORCE_SUBJECTS_SQL,
    "complaints_offense_conform": COMPLAINTS_OFFENSE_CONFORM_SQL,
    "gold_force_combined": GOLD_FORCE_COMBINED_SQL,
    "gold_precincts": SILVER_PRECINCTS_SQL,
    "gold_shootings": SILVER_SHOOTINGS_SQL,
    "force_enriched": FORCE_ENRICHED_SQL,
    "explore_force": EXPLORE_FORCE_SQL,
    "explore_stops": EXPLORE_STOPS_SQL,
    "gold_shootings_stops_date": _link(SILVER_SHOOTINGS_SQL, "occur_date", "stop_frisk_date"),
    "gold_shootings_stops_precinct": _link(SILVER_SHOOTINGS_SQL, "precinct", "stop_location_precinct"),
    "gold_shootings_stops_borough": _link(SILVER_SHOOTINGS_SQL, "boro", "stop_location_boro_name"),
    "gold_force_stops_date": _link(GOLD_FORCE_COMBINED_SQL, "occurrence_date", "stop_frisk_date"),
    "gold_force_stops_precinct": _link(GOLD_FORCE_COMBINED_SQL, "incident_pct", "stop_location_precinct"),
    "gold_force_stops_borough": _link(GOLD_FORCE_COMBINED_SQL, "patrol_borough", "stop_location_patrol_boro_name"),
    "gold_join_cardinality": _cardinality(),
    "precinct_force_vs_stops": _count_pair(
        GOLD_FORCE_COMBINED_SQL, "incident_pct", "stop_location_precinct", "precinct", "incident_count", "stop_count"
    ),
    "shootings_vs_stops_by_date": _count_pair(
        SILVER_SHOOTINGS_SQL, "occur_date", "stop_frisk_date", "date", "victim_count", "stop_count"
    ),
    "borough_force_vs_stops": _count_pair(
        GOLD_FORCE_COMBINED_SQL, "patrol_borough", "stop_location_patrol_boro_name", "borough", "force_count", "stop_count"
    ),
    "precinct_year_activity": _ACTIVITY,
    "stops_cleaning_audit": _AUDIT,
    "silver_rejected_rows": _REJECTED,
    "shootings_distinct_values": _DISTINCT_VALUES,
    "stops_distinct_counts": _DISTINCT_COUNTS,
    "stops_numeric_describe": _DESCRIBE,
    "force_value_counts": _VALUE_COUNTS,
    "stops_borough_counts": _BOROUGH_COUNTS,
    "force_gender_share": _with(_share("enriched", "subject_gender"), **_ENRICHED),
    "force_race_share": _with(_share("enriched", "subject_race"), **_ENRICHED),
    "force_by_weekday": _with(_calendar("enriched", "occurrence_date", "weekday", "isodow") .replace("isodow(occurrence_date)", "isodow(occurrence_date) - 1"), **_ENRICHED),
    "force_by_month": _with(_calendar("enriched", "occurrence_date", "month", "month"), **_ENRICHED),
    "force_by_year": _with(_calendar("enriched", "occurrence_date", "year", "year"), **_ENRICHED),
    "force_top_precincts": _with(_top("explore", "patrol_borough", "incident_pct", 10, True), **_EXPLORE),
    "force_bottom_precincts": _with(_top("explore", "patrol_borough", "incident_pct", 10, False), **_EXPLORE),
    "force_top_neighborhoods": _with(_top("enriched", "patrol_borough", "neighborhoods", 10, True, short=True), **_ENRICHED),
    "force_bottom_neighborhoods": _with(_top("enriched", "patrol_borough", "neighborhoods", 10, False, short=True), **_ENRICHED),
    "force_age_histogram": _with(_histogram("explore", "age", 16), **_EXPLORE),
    "force_age_by_race": _BOX,
    "force_against_officers": _with(_ranked("explore", "force_against_mos"), **_EXPLORE),
    "force_race_crosstab": _CROSSTAB,
    "force_by_age_category": _with(
        "SELECT value AS age_category, count, CAST(row_number() OVER (ORDER BY count DESC, ord) AS INTEGER) AS rank FROM ("
        + _domain("enriched", "age_category", _AGE_LABELS)
        + ")",
        **_ENRICHED,
    ),
    "weapons_by_race": _with(_ranked("weapons", "subject_race"), **_WEAPONS),
    "weapons_top_neighborhoods": _with(
        _top("weapons", "patrol_borough", "neighborhoods", 5, True, "incident_count", short=True), **_WEAPONS
    ),
    "weapons_by_age_category": _with(
        "SELECT value AS age_category, ord AS age_category_order, count FROM ("
        + _domain("weapons", "age_category", _AGE_LABELS)
        + ")",
        **_WEAPONS,
    ),
    "weapons_by_day": _with(
        "SELECT value AS day_name, ord AS day_order, count FROM ("
        + _domain("wd", "d", _DAYS)
        + ")",
        **_WEAPONS,
        wd="SELECT dayname(occurrence_date) AS d FROM weapons WHERE occurrence_date IS NOT NULL",
    ),
    "stops_by_hour": _with(_histogram("xs", "stop_frisk_hour", 24), **_STOPS_X),
    "stops_borough_share": _with(_share("xs", "stop_location_boro_name"), **_STOPS_X),
    "stops_age_histogram": _with(
        _histogram("ages", "age", 16), **_STOPS_X, ages=f"SELECT {_num('suspect_reported_age')} AS age FROM xs"
    ),
    "frisks_by_borough": _with(_pairs("xs", "stop_location_boro_name", "frisked_flag"), **_STOPS_X),
    "frisks_by_race": _with(_pairs("xs", "suspect_race_description", "frisked_flag"), **_STOPS_X),
    "searches_by_race": _with(_pairs("xs", "suspect_race_description", "searched_flag"), **_STOPS_X),
    "frisks_by_build": _with(_pairs("xs", "suspect_body_build_type", "frisked_flag"), **_STOPS_X),
    "frisk_outcomes": _with(_counts("xs", ["frisked_flag", "weapon_found_flag"]), **_STOPS_X),
    "search_outcomes": _with(_counts("xs", ["searched_flag", "weapon_found_flag"]), **_STOPS_X),
    "search_frisk_outcomes": _with(_counts("xs", ["searched_flag", "frisked_flag", "weapon_found_flag"]), **_STOPS_X),
    "stops_by_year": _with("SELECT year2, count(*) AS count FROM s GROUP BY year2", s=SILVER_STOPS_SQL),
    "complaints_by_month": _with(_calendar("sc", "cmplnt_fr_dt", "month", "month"), **_COMPLAINTS),
    "complaints_by_weekday": _with(
        _calendar("sc", "cmplnt_fr_dt", "weekday", "isodow").replace("isodow(cmplnt_fr_dt)", "isodow(cmplnt_fr_dt) - 1"),
        **_COMPLAINTS,
    ),
    "complaints_by_hour": _with(
        "SELECT CAST(split_part(cmplnt_fr_tm, ':', 1) AS INTEGER) AS hour, count(*) AS count FROM sc "
        "WHERE cmplnt_fr_tm IS NOT NULL GROUP BY 1",
        **_COMPLAINTS,
    ),
    "complaints_by_borough": _with(_ranked("sc", "boro_nm"), **_COMPLAINTS),
    "complaints_top_precincts": _with(_top("sc", "boro_nm", "addr_pct_cd", 10, True), **_COMPLAINTS),
    "complaints_bottom_precincts": _with(_top("sc", "boro_nm", "addr_pct_cd", 10, False), **_COMPLAINTS),
    "complaints_by_offense": _with(_ranked("sc", "ofns_desc"), **_COMPLAINTS),
}
