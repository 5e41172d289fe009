"""Schemas and readers for the landing tables, stored as ``<table>.parquet`` in one folder."""

from pyspark.sql import DataFrame, SparkSession

from dictdock.sources.sizes import repartition_small_table
from dictdock.storage import is_visible_to_spark


def _string_columns_ddl(names: str) -> str:
    return ", ".join(f"{name} string" for name in names.split())


_FILE_DDL = "sender_id bigint, file_name string, arrived_at timestamp, content binary"
_RELEASE_DDL = _string_columns_ddl("ot_per_y ot_per_m ot_per_n")
_CLAIM_DDL = (
    "batch_id bigint, sender_id bigint, batch_name string, received_at timestamp, "
    + _string_columns_ddl("ot_per code_lpu msk_ot perscode")
)

TABLE_SCHEMAS = {
    "packages": f"delivery_id bigint, {_FILE_DDL}",
    "xml_files": f"file_id bigint, {_FILE_DDL}",
    "dbf_files": f"file_id bigint, {_FILE_DDL}",
    "rule_files": f"file_id bigint, {_FILE_DDL}",
    "schema_files": "path string, content string",
    "strict_schemas": "path string, content string",
    "manifest_store": (
        f"sender_id bigint, {_string_columns_ddl('package_name nsi_ot_per nsi_number filename basename ext')}, "
        "sha256 string, modified string, records_read bigint"
    ),
    "bundle_files": "sender_id bigint, bundle_name string, path string, content binary",
    "providers": (
        f"sender_id bigint, {_string_columns_ddl('code_lpu code_ur ogrn name_lpu short_name adres')}, "
        f"level_s int, inn string, email string, {_RELEASE_DDL}"
    ),
    "tariffs": (
        "sender_id bigint, code_lpu string, vid_mp int, usl_ok int, vozr string, profil int, "
        f"code_usl string, tarif decimal(10,2), tarif_d decimal(10,2), {_RELEASE_DDL}"
    ),
    "diagnoses": "mkb string, diag_name string, sex string, vozr_in int, vozr_out int, klass string",
    "code_lists": _string_columns_ddl("list_name code title datebeg dateend"),
    "claim_services": (
        f"line_id bigint, {_CLAIM_DDL}, {_string_columns_ddl('vid_mp usl_ok nhistory profil mkb1 mkb2 code_usl code_md')}, "
        f"{_string_columns_ddl('date_in date_out kol_usl res_gosp ish_mov sum_rub')}"
    ),
    "claim_patients": f"row_id bigint, {_CLAIM_DDL}, {_string_columns_ddl('enp fam im birthday sex okato_nas snils vnov')}",
}

# Tables that accept corrected files, and the key columns that identify the file being replaced.
CORRECTABLE_TABLE_KEYS = {
    "schema_files": ["path"],
    "bundle_files": ["sender_id", "bundle_name"],
}
SUPERSEDED_FOLDER = "_superseded/editions"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a landing table, which may be a single file or a folder."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a landing table with its declared schema, excluding superseded file editions."""
    path = table_path(data_dir, table)
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
    if table not in CORRECTABLE_TABLE_KEYS or not is_visible_to_spark(
        spark, f"{path}/{SUPERSEDED_FOLDER}"
    ):
        return df
    editions = read_all_editions(spark, data_dir, table)
    join_keys = [*CORRECTABLE_TABLE_KEYS[table], "edition"]
    superseded = spark.read.schema(editions.select(*join_keys).schema).parquet(
        f"{path}/{SUPERSEDED_FOLDER}"
    )
    return editions.join(superseded, join_keys, "left_anti").select(*df.columns)


def read_all_editions(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the full history of a file table, including each row's ``edition`` and ``checksum``."""
    schema = f"{TABLE_SCHEMAS[table]}, edition int, checksum string"
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, table))
        .fillna(0, "edition")
    )


def read_for_parsing(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a landing table, repartitioning it if small so that expensive per-row work can use all cores."""
    return repartition_small_table(read_table(spark, data_dir, table))
