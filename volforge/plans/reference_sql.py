"""Reference SQL (DuckDB dialect) stating what the archive jobs return.

Each constant is one self-contained SELECT over the raw tables, registered as
views under their own names (``vol_quotes``, ``quote_files``, ``curves``,
``run_requests``, ``landing_files``). The test-suite runs them next to the
Spark jobs and compares the rows. The text is assembled from shared pieces
(cleaning expressions and common table expressions) so that every query
spells the cleaning rules exactly once.
"""

from __future__ import annotations

from volforge.functions.ladder import DEFAULT_STRIKES, STRIKE_LADDER

# Unicode white space, as in ``volforge.functions.columns.WHITESPACE_CHARS``.
_WS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_NUM = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _utrim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _norm(x: str) -> str:
    return f"upper({_utrim(x)})"


def _mid(x: str) -> str:
    t = _utrim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_NUM}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _int(x: str) -> str:
    return f"CAST({x} AS BIGINT)"


def _date(x: str) -> str:
    s = _utrim(x)
    iso = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    isot = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    us = "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
    compact = "[0-9]{8}"

    def part(a, n):
        return _int(f"substr({s}, {a}, {n})")

    def grp(i):
        return _int(f"regexp_extract({s}, '{us}', {i})")

    return (
        "(CASE "
        f"WHEN regexp_full_match({s}, '{iso}') THEN try(make_timestamp({part(1, 4)}, {part(6, 2)}, {part(9, 2)}, 0, 0, 0)) "
        f"WHEN regexp_full_match({s}, '{isot}') THEN try(make_timestamp({part(1, 4)}, {part(6, 2)}, {part(9, 2)}, "
        f"{part(12, 2)}, {part(15, 2)}, {part(18, 2)})) "
        f"WHEN regexp_full_match({s}, '{us}') THEN try(make_timestamp({grp(3)}, {grp(1)}, {grp(2)}, 0, 0, 0)) "
        f"WHEN regexp_full_match({s}, '{compact}') THEN try(make_timestamp({part(1, 4)}, {part(5, 2)}, {part(7, 2)}, 0, 0, 0)) "
        "END)"
    )


def _moneyness(t: str) -> str:
    arms = " ".join(f"WHEN '{label}' THEN {offset}" for label, offset in STRIKE_LADDER)
    return f"(CASE {t} {arms} END)::DOUBLE"


def _ordinal(d: str) -> str:
    return f"CAST(date_diff('day', DATE '0001-01-01', CAST({d} AS DATE)) + 1 AS INTEGER)"


def _in_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_HAS = "coalesce(list_contains({h}, '{n}'), false)"


def _has_all(h: str, names) -> str:
    return " AND ".join(_HAS.format(h=h, n=n) for n in names)


_LADDER = _in_list(label for label, _ in STRIKE_LADDER)
_DEFAULT = _in_list(DEFAULT_STRIKES)

FACTS = f"""facts AS (
  SELECT file_id, path, name, header,
    ends_with(name, '.csv') AS csv,
    header_clean,
    {_HAS.format(h='header_clean', n='date')} AS has_date,
    {_HAS.format(h='header_clean', n='Contract_Month')} AS has_cm,
    ({_has_all('header_trim', ['Basis', 'Type', 'Curve_Date'])}) AS strict_required,
    ({_has_all('header_clean', ['Basis', 'Type', 'Curve_Date'])}) AS clean_required,
    ({_has_all('header_clean', ['Basis', 'Type', 'Call/Put'])}) AS ewma_required
  FROM (
    SELECT file_id, path, header,
      regexp_extract(path, '([^/]*)$', 1) AS name,
      list_transform(header, lambda h: {_utrim("replace(h, chr(8203), '')")}) AS header_clean,
      list_transform(header, lambda h: {_utrim('h')}) AS header_trim
    FROM quote_files
  )
)"""

CLEAN = f"""clean0 AS (
  SELECT q.file_id,
    {_utrim('q.basis')} AS basis,
    {_norm('q.type')} AS type,
    {_norm('q.call_put')} AS call_put,
    {_mid('q.mid')} AS mid,
    {_date('q.curve_date')} AS curve_date,
    CASE WHEN coalesce(f.has_date, false) THEN {_date('q."date"')} ELSE {_date('q.curve_date')} END AS "date",
    nullif({_utrim('q.contract_month')}, '') AS contract_month
  FROM vol_quotes q LEFT JOIN facts f USING (file_id)
),
clean AS (
  SELECT file_id, basis, type, call_put, mid, curve_date, "date",
    strftime("date", '%Y') AS year, strftime("date", '%m') AS month,
    {_moneyness('type')} AS moneyness, contract_month
  FROM clean0
)"""

SURFACE_ROWS = """surf_rows AS (
  SELECT c.* FROM clean c JOIN facts f USING (file_id)
  WHERE f.csv AND c."date" IS NOT NULL AND c.moneyness IS NOT NULL AND c.mid IS NOT NULL
)"""


def _cells(rows: str, where: str = "TRUE", extra: str = "") -> str:
    extra_sel = f"{extra}, " if extra else ""
    return f"""mcells AS (
  SELECT basis, {extra_sel}strftime("date", '%Y-%m') AS period, "date", moneyness, avg(mid) AS vol, count(*) AS quotes
  FROM {rows} WHERE {where} GROUP BY ALL
),
cells AS (
  SELECT basis, {extra_sel}'month' AS period_kind, period, "date", moneyness, vol, {_ordinal('"date"')} AS date_ordinal, quotes FROM mcells
  UNION ALL
  SELECT basis, {extra_sel}'year' AS period_kind, substr(period, 1, 4), "date", moneyness, vol, {_ordinal('"date"')}, quotes FROM mcells
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_SURF_COLS = 'basis, period_kind, period, "date", moneyness, vol, date_ordinal'

# ---------------------------------------------------------------- cleaning

CLEAN_QUOTES = _with(FACTS, CLEAN) + (
    'SELECT file_id, basis, type, call_put, mid, curve_date, "date", year, month, moneyness, contract_month FROM clean'
)

# ---------------------------------------------------------------- extracts

STRIKE_CANDIDATES = f"""cand AS (
  SELECT * , curve_date AS "date", strftime(curve_date, '%Y') AS year, strftime(curve_date, '%m') AS month FROM (
    SELECT q.file_id, {_utrim('q.basis')} AS basis, {_norm('q.type')} AS type, q.call_put, q.mid,
      {_date('q.curve_date')} AS curve_date, q.contract_month
    FROM vol_quotes q JOIN facts f USING (file_id)
    WHERE f.csv AND f.strict_required
  ) WHERE curve_date IS NOT NULL
)"""

_EXTRACT_COLS = 'file_id, basis, type, call_put, mid, curve_date, contract_month, "date", year, month'

EXTRACT_STRIKES = _with(FACTS, STRIKE_CANDIDATES) + (
    f"SELECT {_EXTRACT_COLS} FROM cand WHERE upper(basis) IN ('CENTRAL HUB') "
    f"AND type IN ({_DEFAULT}) AND year = '2024'"
)

EXTRACT_ALL_CURVES = _with(FACTS, STRIKE_CANDIDATES) + (
    f"SELECT {_EXTRACT_COLS} FROM cand WHERE upper(basis) IN (SELECT upper(basis) FROM curves) "
    f"AND type IN ({_DEFAULT})"
)

EXTRACT_QUOTES = _with(FACTS) + f"""SELECT {_EXTRACT_COLS} FROM (
  SELECT *, curve_date AS "date", strftime(curve_date, '%Y') AS year, strftime(curve_date, '%m') AS month FROM (
    SELECT q.file_id, {_utrim('q.basis')} AS basis, {_norm('q.type')} AS type, {_norm('q.call_put')} AS call_put,
      q.mid, {_date('q.curve_date')} AS curve_date, q.contract_month
    FROM vol_quotes q JOIN facts f USING (file_id)
    WHERE f.csv AND f.clean_required
  ) WHERE curve_date IS NOT NULL
) WHERE upper(basis) IN ('CENTRAL HUB', 'GULF POOL') AND type = 'ATM'
  AND curve_date BETWEEN TIMESTAMP '2024-03-01' AND TIMESTAMP '2024-06-30'"""


def _ewma_rows(years, curve_filter: str = "TRUE") -> str:
    """EWMA lines dated by the first '{year}MMDD' in their file name, one copy per matching year."""
    hits = " UNION ALL ".join(
        f"SELECT file_id, has_cm, '{y}' AS y, regexp_extract(name, '({y}[0-9]{{4}})', 1) AS hit "
        "FROM facts WHERE csv AND ewma_required"
        for y in years
    )
    return f"""dated AS (
  SELECT file_id, has_cm, try(make_timestamp({_int('substr(hit, 1, 4)')}, {_int('substr(hit, 5, 2)')},
    {_int('substr(hit, 7, 2)')}, 0, 0, 0)) AS fdate
  FROM ({hits}) WHERE hit <> ''
),
ew AS (
  SELECT q.file_id, {_utrim('q.basis')} AS basis, {_norm('q.type')} AS type, {_norm('q.call_put')} AS call_put,
    q.mid, q.curve_date, q.contract_month, d.fdate AS "date",
    strftime(d.fdate, '%Y') AS year, strftime(d.fdate, '%m') AS month, d.has_cm
  FROM vol_quotes q JOIN dated d USING (file_id)
  WHERE d.fdate IS NOT NULL AND {_norm('q.type')} = 'HIST' AND {_norm('q.call_put')} = 'EWMA'
    AND ({curve_filter})
)"""


_CENTRAL = f"upper({_utrim('q.basis')}) = 'CENTRAL HUB'"

EXTRACT_EWMA = _with(FACTS, _ewma_rows(["2024"], _CENTRAL)) + f"SELECT {_EXTRACT_COLS} FROM ew"

EWMA_EXTRACT_ALL_CURVES = _with(
    FACTS,
    _ewma_rows(range(2014, 2026), f"upper({_utrim('q.basis')}) IN (SELECT upper(basis) FROM curves)"),
) + f"SELECT {_EXTRACT_COLS} FROM ew"

# ---------------------------------------------------------------- surfaces

VOL_SURFACES = _with(FACTS, CLEAN, SURFACE_ROWS, _cells("surf_rows", "basis = 'CENTRAL HUB'")) + (
    f"SELECT {_SURF_COLS} FROM cells"
)

SURFACES_FOR_RANGE = _with(
    FACTS,
    CLEAN,
    SURFACE_ROWS,
    _cells(
        "surf_rows",
        "basis = 'CENTRAL HUB' AND \"date\" BETWEEN TIMESTAMP '2024-02-15' AND TIMESTAMP '2024-04-10'",
    ),
) + f"SELECT {_SURF_COLS} FROM cells"

_ALL_CELLS = _with(FACTS, CLEAN, SURFACE_ROWS, _cells("surf_rows"))

SURFACES_ALL_CURVES = _ALL_CELLS + f"SELECT {_SURF_COLS} FROM cells"

READ_RESULT = _ALL_CELLS + (
    f"SELECT {_SURF_COLS} FROM cells WHERE basis = 'CENTRAL HUB' AND period_kind = 'month' AND period = '2024-03'"
)

SURFACE_BY_CALL_PUT = _with(
    FACTS, CLEAN, SURFACE_ROWS, _cells("surf_rows", "call_put IS NOT NULL", extra="call_put")
) + f"SELECT {_SURF_COLS}, call_put FROM cells WHERE period_kind = 'month'"

_WIDE_COLS = ", ".join(
    f"max(CASE WHEN moneyness = {offset} THEN vol END) AS "
    + ("m_000" if offset == 0 else f"m_{'neg' if offset < 0 else 'pos'}_{int(round(abs(offset) * 100)):03d}")
    for _, offset in STRIKE_LADDER
)

SURFACE_WIDE = _ALL_CELLS + (
    f"SELECT basis, period_kind, period, \"date\", {_WIDE_COLS} FROM cells WHERE basis = 'CENTRAL HUB' GROUP BY ALL"
)

SURFACE_MESH = _ALL_CELLS + """, c AS (SELECT * FROM cells WHERE basis = 'CENTRAL HUB'),
lv AS (SELECT DISTINCT basis, period_kind, period, moneyness FROM c),
dt AS (SELECT DISTINCT basis, period_kind, period, "date" FROM c)
SELECT lv.basis, lv.period_kind, lv.period, lv.moneyness, """ + _ordinal('dt."date"') + """ AS date_ordinal, c.vol
FROM lv JOIN dt USING (basis, period_kind, period)
LEFT JOIN c ON c.basis = lv.basis AND c.period_kind = lv.period_kind AND c.period = lv.period
  AND c.moneyness = lv.moneyness AND c."date" = dt."date\""""

SURFACE_STRIKE_COLUMNS = _ALL_CELLS + (
    "SELECT basis, period_kind, period, list_sort(list_distinct(list(moneyness))) AS levels, "
    'count(DISTINCT "date") AS dates, count(*) AS cells FROM cells GROUP BY ALL'
)

DISTINCT_PERIODS = _ALL_CELLS + "SELECT DISTINCT basis, period_kind, period FROM cells"

SURFACE_COVERAGE = _ALL_CELLS + (
    'SELECT basis, period, count(DISTINCT "date") AS dates, CAST(count(DISTINCT moneyness) AS INTEGER) AS levels, '
    "count(*) AS cells, sum(quotes) AS quotes FROM cells WHERE period_kind = 'month' GROUP BY ALL"
)

UNPIVOT_SURFACE = _ALL_CELLS + (
    "SELECT period, \"date\", moneyness, vol FROM cells WHERE basis = 'CENTRAL HUB' AND period_kind = 'month'"
)

# ---------------------------------------------------------------- series


def _report(cells_cte: str, window: int, keys: str = "basis") -> str:
    """Densify series cells (keys, date, series, vol) and add rolling mean and daily change."""
    return f"""{cells_cte},
axis AS (
  SELECT {keys}, "date", count(*) OVER (PARTITION BY {keys}) AS n FROM (SELECT DISTINCT {keys}, "date" FROM scells)
),
sers AS (SELECT DISTINCT {keys}, series FROM scells),
grid AS (
  SELECT a.*, s.series, c.vol FROM axis a JOIN sers s USING ({keys})
  LEFT JOIN scells c USING ({keys}, "date", series)
),
roll AS (
  SELECT *, CASE WHEN count(vol) OVER w >= least({window}, n, 10) THEN avg(vol) OVER w END AS rolling_mean
  FROM grid WINDOW w AS (PARTITION BY {keys}, series ORDER BY "date" ROWS BETWEEN {window - 1} PRECEDING AND CURRENT ROW)
),
report AS (
  SELECT {keys}, "date", series, vol, rolling_mean,
    rolling_mean - lag(rolling_mean) OVER (PARTITION BY {keys}, series ORDER BY "date") AS daily_change
  FROM roll
)"""


def _ewma_cells(basis_expr: str, where: str = "TRUE") -> str:
    return f"""num AS (
  SELECT {basis_expr} AS basis, "date", nullif({_utrim('contract_month')}, '') AS cm, has_cm, {_mid('mid')} AS mid
  FROM ew WHERE {_mid('mid')} IS NOT NULL AND ({where})
),
flag AS (SELECT basis, bool_or(has_cm) AS any_cm FROM num GROUP BY basis),
scells AS (
  SELECT basis, "date", series, avg(mid) AS vol FROM (
    SELECT n.basis, n."date", CASE WHEN f.any_cm THEN n.cm ELSE 'EWMA_Volatility' END AS series, n.mid
    FROM num n JOIN flag f USING (basis)
  ) WHERE series IS NOT NULL GROUP BY ALL
)"""


_SERIES_COLS = 'basis, "date", series, vol, rolling_mean, daily_change'

VOL_TIME_SERIES = _with(
    FACTS, _ewma_rows(["2024"], _CENTRAL), _report(_ewma_cells("'CENTRAL HUB'"), 21)
) + f"SELECT {_SERIES_COLS} FROM report"

SERIES_FOR_RANGE = _with(
    FACTS,
    _ewma_rows(["2024"], _CENTRAL),
    _report(_ewma_cells("'CENTRAL HUB'", "\"date\" BETWEEN TIMESTAMP '2024-03-01' AND TIMESTAMP '2024-06-28'"), 21),
) + f"SELECT {_SERIES_COLS} FROM report"

SERIES_ALL_CURVES = _with(FACTS, _ewma_rows(["2024"]), _report(_ewma_cells("upper(basis)"), 21)) + (
    f"SELECT {_SERIES_COLS} FROM report"
)


def _contract_cells(basis_expr: str, curve_filter: str = "TRUE") -> str:
    return f"""scells AS (
  SELECT {basis_expr} AS basis, "date", nullif({_utrim('contract_month')}, '') AS series, avg({_mid('mid')}) AS vol
  FROM cand
  WHERE type IN ({_DEFAULT}) AND year = '2024' AND ({curve_filter})
    AND {_mid('mid')} IS NOT NULL AND nullif({_utrim('contract_month')}, '') IS NOT NULL
  GROUP BY ALL
)"""


CONTRACT_TIME_SERIES = _with(
    FACTS, STRIKE_CANDIDATES, _report(_contract_cells("'CENTRAL HUB'", "upper(basis) = 'CENTRAL HUB'"), 21)
) + f"SELECT {_SERIES_COLS} FROM report"

_CONTRACT_ALL = _with(FACTS, STRIKE_CANDIDATES, _report(_contract_cells("upper(basis)"), 21))

CONTRACT_SERIES_ALL_CURVES = _CONTRACT_ALL + f"SELECT {_SERIES_COLS} FROM report"

ROLLING_WINDOW_SWEEP = " UNION ALL ".join(
    "(" + _with(FACTS, STRIKE_CANDIDATES, _report(_contract_cells("upper(basis)"), w))
    + f"SELECT {_SERIES_COLS}, {w} AS \"window\" FROM report)"
    for w in (5, 21, 60)
)

SERIES_RANGE = _CONTRACT_ALL + (
    "SELECT basis, series, count(*) AS dates, min(vol) AS vol_min, max(vol) AS vol_max, "
    "min(rolling_mean) AS rolling_min, max(rolling_mean) AS rolling_max FROM report GROUP BY ALL"
)

FIRST_N_SERIES = _CONTRACT_ALL + f"""SELECT {_SERIES_COLS} FROM report WHERE (basis, series) IN (
  SELECT basis, series FROM (
    SELECT basis, series, dense_rank() OVER (PARTITION BY basis ORDER BY series COLLATE "binary") AS r
    FROM (SELECT DISTINCT basis, series FROM report)
  ) WHERE r <= 3
)"""

LARGEST_DAILY_SHOCKS = _with(FACTS, _ewma_rows(["2024"]), _report(_ewma_cells("upper(basis)"), 21)) + """
SELECT basis, CAST(rk AS INTEGER) AS rank, "date", series, daily_change, rolling_mean FROM (
  SELECT *, row_number() OVER (PARTITION BY basis ORDER BY abs(daily_change) DESC, "date", series) AS rk
  FROM report WHERE daily_change IS NOT NULL
) WHERE rk <= 10"""

_CONTRACT_CENTRAL = _with(
    FACTS, STRIKE_CANDIDATES, _report(_contract_cells("'CENTRAL HUB'", "upper(basis) = 'CENTRAL HUB'"), 21)
)

WRITE_SERIES_REPORT = _CONTRACT_CENTRAL + """
SELECT basis, 'Original_TS' AS sheet, "date", series, vol AS value FROM report
UNION ALL SELECT basis, 'Rolling_21D', "date", series, rolling_mean FROM report
UNION ALL SELECT basis, 'Daily_Change', "date", series, daily_change FROM report"""

FIRST_CURVE_LABEL = _with(FACTS, _ewma_rows(["2024"], _CENTRAL)) + f"""
SELECT coalesce((
  SELECT basis FROM ew WHERE {_mid('mid')} IS NOT NULL ORDER BY "date", basis COLLATE "binary" LIMIT 1
), 'central hub') AS label"""

FLAG_SURFACE_AVAILABLE = _with(
    FACTS,
    CLEAN,
    SURFACE_ROWS,
    STRIKE_CANDIDATES,
    _report(_contract_cells("'CENTRAL HUB'", "upper(basis) = 'CENTRAL HUB'"), 21),
) + """
SELECT DISTINCT r.basis, r.series AS contract_month,
  r.series IN (SELECT strftime("date", '%Y-%m') FROM surf_rows WHERE basis = 'CENTRAL HUB') AS has_surface
FROM report r"""

FULL_ANALYSIS_RUN = _with(
    FACTS,
    STRIKE_CANDIDATES,
    f"""srows AS (
  SELECT basis, "date", {_moneyness('type')} AS moneyness, {_mid('mid')} AS mid FROM cand
  WHERE upper(basis) = 'CENTRAL HUB' AND type IN ({_DEFAULT}) AND year = '2024'
)""",
    _cells("srows", "basis = 'CENTRAL HUB' AND moneyness IS NOT NULL AND mid IS NOT NULL"),
    _ewma_rows(["2024"], _CENTRAL),
    _report(_ewma_cells("'CENTRAL HUB'"), 21),
) + """
SELECT 'surface' AS output, basis, period_kind, period, "date", moneyness, NULL::VARCHAR AS series, vol,
  NULL::DOUBLE AS rolling_mean, NULL::DOUBLE AS daily_change FROM cells
UNION ALL
SELECT 'series', basis, NULL, NULL, "date", NULL, series, vol, rolling_mean, daily_change FROM report"""

# ---------------------------------------------------------------- reports

QUOTE_QUALITY_REPORT = _with(FACTS) + f"""SELECT q.file_id, f.path, count(*) AS rows,
  count(*) FILTER (WHERE q.mid IS NOT NULL AND {_mid('q.mid')} IS NULL) AS bad_mid,
  count(*) FILTER (WHERE q.mid IS NULL) AS null_mid,
  count(*) FILTER (WHERE q.curve_date IS NOT NULL AND {_date('q.curve_date')} IS NULL) AS bad_curve_date,
  count(*) FILTER (WHERE {_norm('q.type')} <> 'HIST' AND {_norm('q.type')} NOT IN ({_LADDER})) AS unknown_type,
  count(*) FILTER (WHERE q.basis IS NULL OR {_utrim('q.basis')} = '') AS null_basis
FROM vol_quotes q LEFT JOIN facts f USING (file_id) GROUP BY q.file_id, f.path"""

UNMAPPED_STRIKE_LABELS = f"""SELECT label, count(*) AS rows, count(DISTINCT file_id) AS files FROM (
  SELECT {_norm('type')} AS label, file_id FROM vol_quotes
) WHERE label <> '' AND label <> 'HIST' AND label NOT IN ({_LADDER}) GROUP BY label"""

UNKNOWN_CURVE_REPORT = f"""SELECT n.basis,
  CASE WHEN n.basis IS NULL THEN 'missing'
       WHEN n.basis IN (SELECT basis FROM curves) THEN 'catalog'
       WHEN upper(n.basis) IN (SELECT upper(basis) FROM curves) THEN 'case_variant'
       ELSE 'unknown' END AS status,
  n.rows
FROM (SELECT nullif({_utrim('basis')}, '') AS basis, count(*) AS rows FROM vol_quotes GROUP BY 1) n"""

CURVE_CATALOG_COVERAGE = _with(
    FACTS,
    CLEAN,
    """agg AS (
  SELECT upper(basis) AS k, CAST(year AS INTEGER) AS year, count(DISTINCT "date") AS days, count(*) AS quotes,
    count(*) FILTER (WHERE moneyness IS NOT NULL) AS surface_quotes,
    count(*) FILTER (WHERE type = 'HIST' AND call_put = 'EWMA') AS ewma_quotes
  FROM clean WHERE mid IS NOT NULL AND "date" IS NOT NULL GROUP BY ALL
)""",
) + """SELECT c.curve_id, c.basis, y.year, coalesce(a.days, 0) AS days, coalesce(a.quotes, 0) AS quotes,
  coalesce(a.surface_quotes, 0) AS surface_quotes, coalesce(a.ewma_quotes, 0) AS ewma_quotes
FROM curves c CROSS JOIN range(2014, 2026) y(year)
LEFT JOIN agg a ON a.k = upper(c.basis) AND a.year = y.year"""

EWMA_DATE_MISMATCH = _with(FACTS, _ewma_rows(["2024"])) + f"""SELECT file_id, CAST("date" AS DATE) AS file_date,
  count(*) AS rows,
  count(*) FILTER (WHERE {_date('curve_date')} IS NULL) AS unparsed,
  count(*) FILTER (WHERE {_date('curve_date')} IS NOT NULL AND CAST({_date('curve_date')} AS DATE) <> CAST("date" AS DATE)) AS differ
FROM ew GROUP BY ALL"""

CLEAN_HEADERS = _with(FACTS) + f"""SELECT file_id, header_clean, header_clean <> header AS changed,
  ({_has_all('header_clean', ['Basis', 'Type', 'Curve_Date'])}) AS has_required
FROM facts WHERE header IS NOT NULL"""

PRUNE_FILES_BY_YEAR = _with(FACTS) + f"""SELECT file_id, path,
  substr(hit, 1, 4) || '-' || substr(hit, 5, 2) AS year_month,
  CAST(try(make_timestamp({_int('substr(hit, 1, 4)')}, {_int('substr(hit, 5, 2)')}, {_int('substr(hit, 7, 2)')}, 0, 0, 0)) AS DATE) AS file_date
FROM (SELECT *, regexp_extract(name, '(2024[0-9]{{4}})', 1) AS hit FROM facts WHERE csv) WHERE hit <> ''"""

PRUNE_FILES_BY_MONTH = _with(FACTS) + "SELECT file_id, path FROM facts WHERE csv AND contains(name, '02')"

LIST_CSV_FILES = """SELECT file_id, path, length, ends_with(name, '.csv') AS lower_suffix FROM (
  SELECT *, regexp_extract(path, '([^/]*)$', 1) AS name FROM landing_files
) WHERE ends_with(lower(name), '.csv') AND NOT starts_with(name, '.')"""

DAILY_SERIES_STREAM = _with(FACTS, CLEAN) + """SELECT upper(basis) AS basis, "date", avg(mid) AS vol, count(*) AS quotes
FROM clean WHERE type = 'HIST' AND call_put = 'EWMA' AND mid IS NOT NULL AND "date" IS NOT NULL GROUP BY ALL"""

SURFACE_CELLS_STREAM = _ALL_CELLS + (
    "SELECT basis, period, \"date\", moneyness, vol, quotes FROM cells WHERE period_kind = 'month'"
)

# ---------------------------------------------------------------- run requests

VALIDATE = f"""req AS (
  SELECT r.*, c.basis AS curve,
    CASE WHEN regexp_full_match({_utrim('r.month')}, '[0-9]{{1,2}}') AND CAST({_utrim('r.month')} AS INTEGER) BETWEEN 1 AND 12
         THEN lpad(CAST(CAST({_utrim('r.month')} AS INTEGER) AS VARCHAR), 2, '0') END AS month_norm,
    coalesce(list_transform(r.strikes, lambda s: {_norm('s')}), [{_DEFAULT}]) AS strikes_norm,
    coalesce(r.rolling_window, 21) AS win,
    (r.start_date IS NOT NULL AND r.end_date IS NOT NULL) AS range_used,
    CASE WHEN regexp_full_match({_utrim('r.start_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN {_date('r.start_date')} END AS s_day,
    CASE WHEN regexp_full_match({_utrim('r.end_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN {_date('r.end_date')} END AS e_day
  FROM run_requests r LEFT JOIN curves c ON upper(c.basis) = upper({_utrim('r.basis')})
),
valid AS (
  SELECT request_id, kind, curve, year, month_norm AS month, strikes_norm AS strikes, CAST(win AS INTEGER) AS "window", range_used,
    CASE WHEN curve IS NULL THEN 'unknown_curve'
         WHEN year NOT BETWEEN 2014 AND 2025 THEN 'bad_year'
         WHEN month IS NOT NULL AND month_norm IS NULL THEN 'bad_month'
         WHEN len(list_filter(strikes_norm, lambda s: s IS NULL OR NOT list_contains([{_LADDER}], s))) > 0 THEN 'bad_strike'
         WHEN win NOT BETWEEN 5 AND 60 THEN 'bad_window'
         WHEN range_used AND (s_day IS NULL OR e_day IS NULL OR s_day > e_day) THEN 'bad_range'
         ELSE 'ok' END AS status,
    CASE WHEN range_used THEN s_day END AS s_day, CASE WHEN range_used THEN e_day END AS e_day
  FROM req
)"""

VALIDATE_RUN_REQUESTS = _with(VALIDATE) + (
    'SELECT request_id, kind, curve, year, month, strikes, "window", range_used, status FROM valid'
)

_REQ_PERIOD = (
    "(CASE WHEN v.range_used THEN x.\"date\" BETWEEN v.s_day AND v.e_day "
    "ELSE strftime(x.\"date\", '%Y') = lpad(CAST(v.year AS VARCHAR), 4, '0') END) "
    "AND (v.month IS NULL OR strftime(x.\"date\", '%m') = v.month)"
)

SERVE_SURFACE_REQUESTS = _with(FACTS, CLEAN, SURFACE_ROWS, _cells("surf_rows"), VALIDATE) + f"""SELECT v.request_id, x.basis,
  k.period_kind, CASE WHEN k.period_kind = 'month' THEN strftime(x."date", '%Y-%m') ELSE strftime(x."date", '%Y') END AS period,
  x."date", x.moneyness, x.vol
FROM valid v JOIN mcells x ON x.basis = v.curve AND {_REQ_PERIOD}
CROSS JOIN (VALUES ('month'), ('year')) k(period_kind)
WHERE v.status = 'ok' AND v.kind = 'surface'"""

SERVE_EXTRACT_REQUESTS = _with(FACTS, STRIKE_CANDIDATES, VALIDATE) + f"""SELECT v.request_id, x.file_id, x.basis, x.type,
  x.call_put, x.mid, x.curve_date, x.contract_month, x."date", x.year, x.month
FROM valid v JOIN cand x ON upper(x.basis) = upper(v.curve) AND x.year = lpad(CAST(v.year AS VARCHAR), 4, '0')
  AND list_contains(v.strikes, x.type) AND (v.month IS NULL OR x.month = v.month)
WHERE v.status = 'ok' AND v.kind = 'strike_extract'"""

SERVE_SERIES_REQUESTS = _with(
    FACTS,
    _ewma_rows(range(2014, 2026)),
    VALIDATE,
    f"""num AS (
  SELECT v.request_id, v.curve AS basis, v."window" AS w, x."date", nullif({_utrim('x.contract_month')}, '') AS cm,
    x.has_cm, {_mid('x.mid')} AS mid
  FROM valid v JOIN ew x ON upper(x.basis) = upper(v.curve) AND x.year = lpad(CAST(v.year AS VARCHAR), 4, '0')
  WHERE v.status = 'ok' AND v.kind = 'series' AND {_mid('x.mid')} IS NOT NULL
    AND (v.month IS NULL OR x.month = v.month)
    AND (NOT v.range_used OR x."date" BETWEEN v.s_day AND v.e_day)
),
flag AS (SELECT request_id, bool_or(has_cm) AS any_cm FROM num GROUP BY request_id),
scells AS (
  SELECT request_id, basis, w, "date", series, avg(mid) AS vol FROM (
    SELECT n.*, CASE WHEN f.any_cm THEN n.cm ELSE 'EWMA_Volatility' END AS series FROM num n JOIN flag f USING (request_id)
  ) WHERE series IS NOT NULL GROUP BY ALL
),
axis AS (
  SELECT request_id, basis, w, "date", row_number() OVER (PARTITION BY request_id ORDER BY "date") AS rn,
    count(*) OVER (PARTITION BY request_id) AS n
  FROM (SELECT DISTINCT request_id, basis, w, "date" FROM scells)
),
grid AS (
  SELECT a.*, s.series, c.vol FROM axis a JOIN (SELECT DISTINCT request_id, series FROM scells) s USING (request_id)
  LEFT JOIN scells c USING (request_id, "date", series)
),
roll AS (
  SELECT g.request_id, g.basis, g."date", g.series, g.vol,
    CASE WHEN count(h.vol) >= least(g.w, g.n, 10) THEN avg(h.vol) END AS rolling_mean
  FROM grid g JOIN grid h ON h.request_id = g.request_id AND h.series = g.series AND h.rn BETWEEN g.rn - g.w + 1 AND g.rn
  GROUP BY g.request_id, g.basis, g."date", g.series, g.vol, g.w, g.n
)""",
) + """SELECT request_id, basis, "date", series, vol, rolling_mean,
  rolling_mean - lag(rolling_mean) OVER (PARTITION BY request_id, series ORDER BY "date") AS daily_change
FROM roll"""

# ---------------------------------------------------------------- all catalog curves side by side

SURFACES_BY_CATALOG_CURVE = _with(FACTS, CLEAN, SURFACE_ROWS) + """SELECT u.curve_id, u.basis, strftime(s."date", '%Y-%m') AS period,
  s."date", s.moneyness, avg(s.mid) AS vol, count(*) AS quotes,
  avg(s.mid) FILTER (WHERE s.basis = u.basis) AS exact_vol, count(*) FILTER (WHERE s.basis = u.basis) AS exact_quotes
FROM surf_rows s JOIN curves u ON upper(s.basis) = upper(u.basis) GROUP BY ALL"""

FILLED_SURFACES = _with(
    FACTS,
    CLEAN,
    SURFACE_ROWS,
    _cells("surf_rows", "basis <> ''"),
    """span AS (SELECT basis, period, "date", min(moneyness) AS lo, max(moneyness) AS hi FROM mcells GROUP BY ALL),
grid AS (SELECT basis, period, "date", lo + 0.25 * unnest(range(0, CAST((hi - lo) * 4 AS BIGINT) + 1)) AS moneyness FROM span),
near AS (
  SELECT g.basis, g.period, g."date", g.moneyness,
    max(c.moneyness) FILTER (WHERE c.moneyness <= g.moneyness) AS below, arg_max(c.vol, c.moneyness) FILTER (WHERE c.moneyness <= g.moneyness) AS v0,
    min(c.moneyness) FILTER (WHERE c.moneyness >= g.moneyness) AS above, arg_min(c.vol, c.moneyness) FILTER (WHERE c.moneyness >= g.moneyness) AS v1
  FROM grid g JOIN mcells c ON g.basis = c.basis AND g."date" = c."date" GROUP BY ALL
)""",
) + """SELECT basis, period, "date", moneyness,
  CASE WHEN below = above THEN v0 ELSE v0 + (v1 - v0) * (moneyness - below) / (above - below) END AS vol, below <> above AS filled
FROM near"""

ATM_TERM_STRUCTURE = _with(
    FACTS,
    CLEAN,
    SURFACE_ROWS,
    """named AS (
  SELECT upper(basis) AS basis, "date", mid,
    CASE WHEN regexp_full_match(contract_month, '[0-9]{4}-(0[1-9]|1[0-2])') THEN contract_month
      WHEN regexp_full_match(contract_month, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{2}')
      THEN '20' || right(contract_month, 2) || '-' || lpad(CAST((instr('janfebmaraprmayjunjulaugsepoctnovdec', lower(left(contract_month, 3))) + 2) // 3 AS VARCHAR), 2, '0')
    END AS contract_month
  FROM surf_rows WHERE moneyness = 0 AND basis <> ''
),
points AS (
  SELECT basis, "date",
    CAST((CAST(left(contract_month, 4) AS INTEGER) - year("date")) * 12 + CAST(right(contract_month, 2) AS INTEGER) - month("date") AS INTEGER) AS tenor,
    contract_month, avg(mid) AS vol, count(*) AS quotes
  FROM named WHERE contract_month IS NOT NULL GROUP BY ALL
)""",
) + """SELECT *, vol - first_value(vol) OVER (PARTITION BY basis, "date" ORDER BY tenor) AS front_spread FROM points"""

IMPLIED_VS_EWMA = _with(
    FACTS,
    CLEAN,
    SURFACE_ROWS,
    _ewma_rows(range(2014, 2026), f"upper({_utrim('q.basis')}) IN (SELECT upper(basis) FROM curves)"),
    f"""implied AS (
  SELECT upper(basis) AS basis, CAST("date" AS DATE) AS d, avg(mid) AS implied FROM surf_rows
  WHERE moneyness = 0 AND upper(basis) IN (SELECT upper(basis) FROM curves) GROUP BY ALL
),
levels AS (
  SELECT upper(basis) AS basis, CAST("date" AS DATE) AS ewma_date, avg({_mid('mid')}) AS ewma FROM ew
  WHERE {_mid('mid')} IS NOT NULL GROUP BY ALL
)""",
) + """SELECT i.basis, i.d AS "date", i.implied, l.ewma_date, l.ewma, i.implied - l.ewma AS spread
FROM implied i ASOF LEFT JOIN levels l ON i.basis = l.basis AND i.d >= l.ewma_date"""

ARCHIVE_GAPS = _with(
    FACTS,
    CLEAN,
    """own AS (
  SELECT DISTINCT u.curve_id, CAST(c."date" AS DATE) AS d FROM clean c JOIN curves u ON upper(c.basis) = upper(u.basis)
  WHERE c.mid IS NOT NULL AND year(c."date") BETWEEN 2014 AND 2025
),
days AS (SELECT d, row_number() OVER (ORDER BY d) AS n FROM (SELECT DISTINCT d FROM own)),
missing AS (
  SELECT u.curve_id, u.basis, days.d, days.n - row_number() OVER (PARTITION BY u.curve_id ORDER BY days.d) AS run
  FROM curves u JOIN days ON days.d >= u.listed_on ANTI JOIN own ON own.curve_id = u.curve_id AND own.d = days.d
)""",
) + """SELECT curve_id, basis, min(d) AS first_day, max(d) AS last_day, count(*) AS days, max(d) = (SELECT max(d) FROM days) AS still_open
FROM missing GROUP BY curve_id, basis, run"""

QUERIES: dict[str, str] = {
    "surfaces_by_catalog_curve": SURFACES_BY_CATALOG_CURVE,
    "filled_surfaces": FILLED_SURFACES,
    "atm_term_structure": ATM_TERM_STRUCTURE,
    "implied_vs_ewma": IMPLIED_VS_EWMA,
    "archive_gaps": ARCHIVE_GAPS,
    "clean_quotes": CLEAN_QUOTES,
    "extract_strikes": EXTRACT_STRIKES,
    "extract_quotes": EXTRACT_QUOTES,
    "extract_ewma": EXTRACT_EWMA,
    "extract_all_curves": EXTRACT_ALL_CURVES,
    "ewma_extract_all_curves": EWMA_EXTRACT_ALL_CURVES,
    "vol_surfaces": VOL_SURFACES,
    "surfaces_for_range": SURFACES_FOR_RANGE,
    "surfaces_all_curves": SURFACES_ALL_CURVES,
    "surface_by_call_put": SURFACE_BY_CALL_PUT,
    "surface_wide": SURFACE_WIDE,
    "surface_mesh": SURFACE_MESH,
    "surface_strike_columns": SURFACE_STRIKE_COLUMNS,
    "distinct_periods": DISTINCT_PERIODS,
    "surface_coverage": SURFACE_COVERAGE,
    "unpivot_surface": UNPIVOT_SURFACE,
    "read_result": READ_RESULT,
    "vol_time_series": VOL_TIME_SERIES,
    "series_for_range": SERIES_FOR_RANGE,
    "contract_time_series": CONTRACT_TIME_SERIES,
    "series_all_curves": SERIES_ALL_CURVES,
    "contract_series_all_curves": CONTRACT_SERIES_ALL_CURVES,
    "rolling_window_sweep": ROLLING_WINDOW_SWEEP,
    "series_range": SERIES_RANGE,
    "first_n_series": FIRST_N_SERIES,
    "largest_daily_shocks": LARGEST_DAILY_SHOCKS,
    "first_curve_label": FIRST_CURVE_LABEL,
    "write_series_report": WRITE_SERIES_REPORT,
    "flag_surface_available": FLAG_SURFACE_AVAILABLE,
    "full_analysis_run": FULL_ANALYSIS_RUN,
    "list_csv_files": LIST_CSV_FILES,
    "daily_series_stream": DAILY_SERIES_STREAM,
    "surface_cells_stream": SURFACE_CELLS_STREAM,
}
