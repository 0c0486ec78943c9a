"""Revision records as JSON lines: strict parsing, validation and schema inference.

Lines are a batch or streaming DataFrame of (line_id, shard, json_line). They are read from the
`revision_lines` table, or from gzip files named <prefix><shard>.json.gz.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from placekin.functions.strict_json import object_members
from placekin.operators.staging import repartition_for_parsing, stage
from placekin.session import apply_runtime_defaults
from placekin.sources.tables import (
    file_stream_reader,
    has_table,
    read_table,
    stream_table,
)

TABLE = "revision_lines"
FIELDS = ("rpageid", "rpagens", "rtime", "runm", "ruid", "ruip")
TIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z"
)
JSON_TYPES = ("array", "boolean", "number", "object", "string")

# Lines up to this size cannot exceed Spark's parser limits on digits, depth, names or strings.
ALWAYS_PARSED_BYTES = 1000


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines table if present, otherwise the shard files, with IDs valid for one scan."""
    if has_table(spark, folder, TABLE):
        return repartition_for_parsing(read_table(spark, folder, TABLE))
    return _read_shard_lines(
        apply_runtime_defaults(spark).read, folder, "monotonically_increasing_id()"
    )


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from files as they arrive. Lines from shard files have a null `line_id`."""
    if has_table(spark, folder, TABLE):
        return stream_table(spark, folder, TABLE)
    return _read_shard_lines(file_stream_reader(spark), folder, "bigint(null)")


def classify(lines_df: DataFrame) -> DataFrame:
    """Add each line's validation `status` and, if it is 'ok', its six parsed fields.

    The first failed check sets the status: 'malformed', 'bad_type' (a field that is neither a
    string nor null), 'no_page' or 'bad_time' (not a valid timestamp like 2019-07-04T16:20:05Z).
    """
    field_exprs = {name: f"variant_get(document, '$.{name}')" for name in FIELDS}
    wrong_type_expr = " or ".join(
        f"schema_of_variant({expr}) not in ('STRING', 'VOID') "
        f"or members['{name}'].json_type not in ('string', 'null')"
        for name, expr in field_exprs.items()
    )
    extracted_df = _with_parsed_json(lines_df).selectExpr(
        *lines_df.columns,
        "document is null and members is null as _malformed",
        f"{wrong_type_expr} as _wrong_type",
        *(
            f"coalesce(try_cast({expr} as string), members['{name}'].text) as {name}"
            for name, expr in field_exprs.items()
        ),
    )
    status_expr = f"""case
        when _malformed then 'malformed'
        when _wrong_type then 'bad_type'
        when coalesce(rpageid, '') = '' then 'no_page'
        when rtime rlike r'{TIME_PATTERN}' and year(try_cast(left(rtime, 10) as date)) > 0 then 'ok'
        else 'bad_time' end"""
    return extracted_df.withColumn("status", F.expr(status_expr)).selectExpr(
        *lines_df.columns,
        "status",
        *(f"if(status = 'ok', {name}, null) as {name}" for name in FIELDS),
    )


def field_statistics(lines_df: DataFrame) -> DataFrame:
    """Return occurrence counts and JSON types for each top-level field of the well-formed lines."""
    spark = lines_df.sparkSession
    documents_df = _with_parsed_json(lines_df).selectExpr(
        "document",
        "document is not null or members is not null as is_object",
        "posexplode_outer(members) as (member_pos, member_key, member)",
    )
    members_df = documents_df.lateralJoin(
        spark.tvf.variant_explode_outer(F.col("document").outer())
    )
    json_type_expr = """case left(schema_of_variant(value), 4)
        when 'VOID' then 'null' when 'ARRA' then 'array' when 'BOOL' then 'boolean'
        when 'OBJE' then 'object' when 'STRI' then 'string' else 'number' end"""
    seen_types_expr = ", ".join(
        f"max(if(json_type = '{name}', '{name}', null))" for name in JSON_TYPES
    )
    field_stats_df = stage(
        members_df.selectExpr(
            "coalesce(key, member_key) as field_name",
            f"coalesce(member.json_type, {json_type_expr}) as json_type",
            "is_object and coalesce(pos, member_pos, 0) = 0 as opens_line",
        )
        .groupBy("field_name")
        .agg(
            F.expr("count(*) as present"),
            F.expr("count_if(json_type = 'null') as null_values"),
            F.expr("count_if(opens_line) as lines_opened"),
            F.expr(f"concat_ws(',', {seen_types_expr}) as json_types"),
        )
    )
    absent_count = field_stats_df.selectExpr("sum(lines_opened)").scalar() - F.col(
        "present"
    )
    return field_stats_df.filter("field_name is not null").select(
        "field_name",
        "present",
        "null_values",
        absent_count.alias("absent"),
        "json_types",
    )


def _with_parsed_json(lines_df: DataFrame) -> DataFrame:
    """Add a `document` variant, or a `members` map for lines that exceed Spark's parser limits.

    Both are null unless the line is exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the line is
    parsed in an array with its own hash, which is the second element only if nothing else follows.
    """
    apply_runtime_defaults(lines_df.sparkSession)
    sentinel_expr = "string(xxhash64(json_line))"
    wrapped_expr = (
        f"""try_parse_json(concat('[', json_line, ',"', {sentinel_expr}, '"]'))"""
    )
    is_object_expr = (
        f"_sealed is not null and try_variant_get(_sealed, '$[1]', 'string') = {sentinel_expr} "
        r"and json_line rlike r'\A[ \t\r\n]*+\{'"
    )
    needs_fallback = F.expr(
        f"_sealed is null and octet_length(json_line) > {ALWAYS_PARSED_BYTES}"
    )
    return lines_df.selectExpr("*", f"{wrapped_expr} as _sealed").select(
        *lines_df.columns,
        F.expr(f"if({is_object_expr}, variant_get(_sealed, '$[0]'), null) as document"),
        object_members(F.when(needs_fallback, F.col("json_line")), FIELDS).alias(
            "members"
        ),
    )


def _read_shard_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, id_expr: str
) -> DataFrame:
    lines_df = reader.text(
        folder, pathGlobFilter="*[0-9].json.gz", lineSep="\n"
    ).selectExpr(
        f"{id_expr} as line_id",
        r"int(regexp_extract(_metadata.file_name, r'([0-9]+)\.json\.gz\z')) as shard",
        "value as json_line",
    )
    return repartition_for_parsing(lines_df, even_parts=not lines_df.isStreaming)
