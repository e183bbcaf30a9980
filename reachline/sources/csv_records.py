"""Find record boundaries in parallel in CSV files with multiline quoted fields.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot tell whether it is inside
a quoted field. This module derives that state from the parity of a running quote count over the preceding lines.
"""

from pyspark.sql import DataFrame

from reachline.errors import DamagedInputError
from reachline.functions.sql import exprs, literal, quoted
from reachline.operators.running import with_prior_aggregates
from reachline.scratch import materialize

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r][^,\r]*+)?+'
_RECORD_PATTERN = literal(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z")
_IS_NOT_BLANK = r"btrim(value, ' \r') != ''"


def is_complete_record(line: str) -> str:
    """Return a SQL predicate that checks whether a line closes every quoted field it opens."""
    return f"""(NOT contains({line}, '"') OR {line} RLIKE {_RECORD_PATTERN})"""


def assemble_records(lines_df: DataFrame) -> DataFrame | None:
    """Assemble CSV records from a text scan split on line feeds only, dropping headers and blank lines.

    Returns None if a file has stray quotes, since quote parity then cannot identify record boundaries.
    """
    indexed_df = lines_df.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        "struct(_metadata.file_block_start, monotonically_increasing_id() AS number) AS _place",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS _toggles""",
    )
    running_counts_df = with_prior_aggregates(
        indexed_df,
        ["_file"],
        ["_place"],
        {"_before": "_toggles", "_n_filled": f"int({_IS_NOT_BLANK})"},
    )
    quote_state_df = materialize(
        running_counts_df.selectExpr(
            "*", "_before % 2 AS _continues", "(_before + _toggles) % 2 AS _goes_on"
        )
    )

    balanced_line_sql = (
        """concat(if(_continues = 1, '"', ''), value, if(_goes_on = 1, '"', ''))"""
    )
    open_quote_check_sql = (
        """_goes_on = 0 OR NOT concat(if(_continues = 1, '"', ''), value) RLIKE """
        + _RECORD_PATTERN
    )
    file_checks = exprs(
        f"every({is_complete_record(balanced_line_sql)} AND ({open_quote_check_sql})) AS is_regular",
        "sum(_toggles) % 2 AS is_open",
    )
    malformed_file = (
        quote_state_df.groupBy("_file")
        .agg(*file_checks)
        .filter("NOT is_regular OR is_open = 1")
        .orderBy("is_regular")
        .first()
    )
    if malformed_file and malformed_file.is_regular:
        raise DamagedInputError(f"{malformed_file['_file']} ends inside a quoted field")
    if malformed_file:
        return None

    partition_columns = [quoted(name) for name in lines_df.columns[1:]]
    fragments_df = with_prior_aggregates(
        quote_state_df.filter("_continues + _goes_on > 0"),
        ["_file"],
        ["_place"],
        {"_record": "1 - _goes_on"},
    )
    multiline_df = fragments_df.groupBy("_file", "_record", *partition_columns).agg(
        *exprs(
            r"array_join(sort_array(collect_list(struct(_place, value))).value, '\n')",
            "min(_n_filled)",
        )
    )
    single_line_df = quote_state_df.filter("_continues + _goes_on = 0").select(
        *partition_columns, "value", "_n_filled"
    )
    records_df = single_line_df.union(multiline_df.drop("_file", "_record")).filter(
        f"_n_filled > 0 AND {_IS_NOT_BLANK}"
    )
    return records_df.selectExpr(
        r"trim(TRAILING '\r' FROM value) AS value", *partition_columns
    )
