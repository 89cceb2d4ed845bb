"""DuckDB SQL for the file validation queries, computed from the archived CSV text."""

from gustline.queries.common_sql import SENSOR_COLUMNS, first_per_key
from gustline.schema import CSV_HEADERS, SENSORS

_CELL_PATTERN = '"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|'
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?"
)
_NULL_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')"
_HEADER_NAMES = list(CSV_HEADERS.values())
_COLUMNS_BY_HEADER = ", ".join(
    f"cells[list_position(header, '{header}')] AS {column}"
    for column, header in CSV_HEADERS.items()
)
_SNAPSHOT_DATE = r"try_cast(regexp_extract(file_path, '^snapshots/[^/]+/(\d{4}-\d\d-\d\d)\.csv$', 1) AS DATE)"


def _cast_if_matches(column: str, pattern: str, sql_type: str) -> str:
    trimmed = f"trim({column}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_cast({trimmed} AS {sql_type}) END"


def _select_bad_cells(column: str, header: str) -> str:
    must_parse = (
        "true"
        if column == "turbine_id"
        else f"trim(texts.{column}, ' ') NOT IN {_NULL_TOKENS}"
    )
    return f"""
    SELECT file_path, row_no, '{header}' AS column_name, texts.{column} AS raw_value
    FROM texts JOIN typed USING (file_path, row_no) ANTI JOIN absent_columns USING (file_path)
    WHERE typed.{column} IS NULL AND {must_parse}"""


SOURCE_GROUP = """
SELECT file_path, group_id, min_id, max_id
FROM (
    SELECT file_path, try_cast(regexp_extract(
        string_split(file_path, '/')[CASE WHEN file_path LIKE 'snapshots/%' THEN -2 ELSE -1 END],
        '^data_group_([0-9]+)', 1) AS BIGINT) AS group_id
    FROM feed_files)
LEFT JOIN turbine_groups USING (group_id)"""

PARSED_FILES = f"""
WITH lines AS (
    SELECT file_path, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) - 1 AS row_no
    FROM (
        SELECT file_path, list_filter(
            regexp_split_to_array(regexp_replace(csv_text, '^' || chr(65279), ''), '\\r?\\n'),
            lambda line: line <> '') AS all_lines
        FROM feed_files)
), split AS MATERIALIZED (
    SELECT file_path, row_no, regexp_full_match(line || ',', '(({_CELL_PATTERN}),)*') AS is_closed,
        list_transform(regexp_extract_all(line || ',', '({_CELL_PATTERN}),', 1), lambda cell: nullif(
            CASE WHEN cell LIKE '"%' THEN replace(regexp_replace(cell, '^"((?:[^"]|"")*)"', '\\1'), '""', '"')
                ELSE cell END, '')) AS cells
    FROM lines
), well_formed AS MATERIALIZED (
    SELECT file_path, any_value(cells) FILTER (row_no = 0) AS header, count(*) - 1 AS n_rows
    FROM split GROUP BY file_path HAVING bool_and(is_closed) AND max(len(cells)) = len(header)
), texts AS MATERIALIZED (
    SELECT file_path, row_no, {_COLUMNS_BY_HEADER} FROM split JOIN well_formed USING (file_path) WHERE row_no > 0
), typed AS MATERIALIZED (
    SELECT file_path, row_no, {_cast_if_matches("ts", _TIMESTAMP_PATTERN, "TIMESTAMP")} AS ts,
        try_cast(trunc({_cast_if_matches("turbine_id", _NUMBER_PATTERN, "DECIMAL(38, 18)")}) AS BIGINT) AS turbine_id,
        {", ".join(f"{_cast_if_matches(sensor, _NUMBER_PATTERN, 'DOUBLE')} AS {sensor}" for sensor in SENSORS)}
    FROM texts
), absent_columns AS (
    SELECT file_path, column_name FROM (SELECT *, unnest({_HEADER_NAMES}) AS column_name FROM well_formed)
    WHERE list_position(header, column_name) IS NULL
), bad_cells AS (
    {" UNION ALL ".join(_select_bad_cells(column, header) for column, header in CSV_HEADERS.items())}
), senders AS ({SOURCE_GROUP}
), foreign_ids AS (
    SELECT file_path, group_id, turbine_id, count(*) AS n_rows, min(row_no) AS first_row_no
    FROM typed JOIN senders USING (file_path) WHERE turbine_id NOT BETWEEN min_id AND max_id GROUP BY ALL
), verdicts AS MATERIALIZED (
    SELECT senders.*, arrived_at, n_rows,
        CASE
            WHEN csv_text IS NULL THEN 'missing'
            WHEN file_path NOT IN (SELECT file_path FROM split) THEN 'empty'
            WHEN header IS NULL THEN 'malformed'
            WHEN file_path IN (SELECT file_path FROM absent_columns) THEN 'missing_column'
            WHEN file_path IN (SELECT file_path FROM bad_cells) THEN 'bad_value'
            WHEN group_id IS NULL THEN 'bad_group_name'
            WHEN min_id IS NULL THEN 'unknown_group'
            WHEN file_path IN (SELECT file_path FROM foreign_ids) THEN 'id_out_of_range'
            ELSE 'accepted'
        END AS verdict
    FROM feed_files JOIN senders USING (file_path) LEFT JOIN well_formed USING (file_path)
), accepted_rows AS (
    SELECT typed.*, group_id, arrived_at FROM typed JOIN verdicts USING (file_path) WHERE verdict = 'accepted'
), snapshots AS (
    SELECT *, string_split(file_path, '/')[2] AS folder, {_SNAPSHOT_DATE} AS snapshot_date
    FROM verdicts WHERE snapshot_date IS NOT NULL
), own_day_rows AS (
    SELECT accepted_rows.*, snapshot_date FROM accepted_rows JOIN snapshots USING (file_path)
    WHERE ts::DATE = snapshot_date
)"""

CSV_SCAN = f"{PARSED_FILES} SELECT * FROM texts"

CSV_READ_ERRORS = f"""{PARSED_FILES}
SELECT file_path, verdict AS reason FROM verdicts WHERE verdict IN ('missing', 'empty', 'malformed')"""

MISSING_REQUIRED_COLUMNS = f"{PARSED_FILES} SELECT * FROM absent_columns"

BAD_VALUE_CELLS = f"{PARSED_FILES} SELECT * FROM bad_cells"

FILE_VERDICTS = (
    f"{PARSED_FILES} SELECT file_path, group_id, verdict, n_rows FROM verdicts"
)

VALIDATED_INGEST = (
    f"{PARSED_FILES} SELECT * EXCLUDE (group_id, arrived_at) FROM accepted_rows"
)

MISSING_TURBINES = f"""{PARSED_FILES}
SELECT * FROM (
    SELECT file_path, group_id, unnest(generate_series(min_id, max_id)) AS turbine_id
    FROM verdicts WHERE verdict IN ('accepted', 'id_out_of_range'))
ANTI JOIN typed USING (file_path, turbine_id)"""

OUT_OF_RANGE_IDS = f"""{PARSED_FILES}
SELECT foreign_ids.* FROM foreign_ids JOIN verdicts USING (file_path) WHERE verdict = 'id_out_of_range'"""

SNAPSHOT_DAY_ROWS = f"""{PARSED_FILES}
SELECT file_path, row_no, group_id, snapshot_date, ts, turbine_id, {SENSOR_COLUMNS} FROM own_day_rows"""

SNAPSHOT_CATALOG = f"""{PARSED_FILES}, calendar AS (
    SELECT folder, unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS day
    FROM snapshots GROUP BY folder
)
SELECT calendar.folder, day AS snapshot_date, coalesce(verdict, 'not_sent') AS status,
    CASE WHEN verdict = 'accepted'
        THEN (SELECT count(*) FROM own_day_rows WHERE own_day_rows.file_path = own.file_path) END AS n_day_rows,
    CASE WHEN verdict IS NOT NULL THEN EXISTS (
        SELECT 1 FROM snapshots other
        WHERE other.folder = own.folder AND other.snapshot_date > day AND other.arrived_at < own.arrived_at
    ) END AS out_of_order
FROM calendar LEFT JOIN snapshots own ON own.folder = calendar.folder AND own.snapshot_date = day"""

SNAPSHOT_IGNORED_CHANGES = f"""{PARSED_FILES}, pairs AS (
    SELECT file_path AS newer, snapshot_date, lag(file_path) OVER (PARTITION BY folder ORDER BY snapshot_date) AS older
    FROM snapshots WHERE verdict = 'accepted' QUALIFY older IS NOT NULL
), firsts AS (
    SELECT *, [{SENSOR_COLUMNS}] AS sensors FROM ({first_per_key("FROM accepted_rows", "file_path, turbine_id, ts", "row_no")})
), old_side AS (SELECT * FROM pairs JOIN firsts ON file_path = older AND ts < snapshot_date
), new_side AS (SELECT * FROM pairs JOIN firsts ON file_path = newer AND ts < snapshot_date
)
SELECT newer AS file_path, turbine_id, ts,
    CASE WHEN old_side.row_no IS NULL THEN 'added' WHEN new_side.row_no IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    old_side.power_output AS old_power, new_side.power_output AS new_power
FROM old_side FULL JOIN new_side USING (newer, turbine_id, ts)
WHERE old_side.sensors IS DISTINCT FROM new_side.sensors"""
