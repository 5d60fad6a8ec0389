"""Publish the masked company table, the views and each role's objects for analysts and dashboards.

Access control is enforced by storage permissions, not by Spark. The masked table is therefore stored
outside the gold directory, and none of the limited role's objects read from `dim_company` at query time.
"""

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.masking import CONTACT_MASKS
from innledger.functions.sql import quote_identifier, literal, projection
from innledger.operators.grouping import aggregate, sum_exprs, union_all
from innledger.plans.gold import build_scratch_warehouse
from innledger.plans.star import open_star
from innledger.scratch import materialize_to_parquet
from innledger.sources.folders import Folder
from innledger.sources.tables import Table
from innledger.sources.warehouse import GOLD_SORT_ORDERS, Warehouse

# Catalog databases: one for gold and the unmasked views, and one for masked data only.
GOLD_DATABASE = "innledger_gold"
LIMITED_DATABASE = "innledger_limited"

# Pass-through view -> its underlying table.
VIEWS = {
    "v_dim_company_full": "dim_company",
    "v_dim_accommodation_full": "dim_accommodation",
    "v_fact_company_quarter_full": "fact_company_quarter",
    "v_fact_accommodation_snapshot_full": "fact_accommodation_snapshot",
    "v_dim_company_limited": "dim_company_limited",
}

# Role -> the tables and views that it may read.
ROLES = {
    "analyst_full": (*GOLD_SORT_ORDERS, "dim_company_limited", *VIEWS),
    "dashboard": (*GOLD_SORT_ORDERS, *VIEWS),
    "analyst_limited": (
        "dim_company_limited",
        "v_dim_company_limited",
        "dim_feature",
        "dim_geography",
        "dim_calendar_quarter",
        "bridge_accommodation_feature",
        "fact_company_quarter",
        "fact_accommodation_snapshot",
    ),
}


def mask_company_contacts(dim_company_df: DataFrame) -> DataFrame:
    """Mask the email, phone and address of every company version, leaving other columns unchanged."""
    return dim_company_df.selectExpr(*projection(dim_company_df.columns, CONTACT_MASKS))


def publish_limited(warehouse: Warehouse, dim_company_df: DataFrame) -> DataFrame:
    """Overwrite the masked table, register the limited view over it, and return the view."""
    masked_df = warehouse.dim_company_limited.rebuilt(
        mask_company_contacts(dim_company_df)
    )
    masked_df.createOrReplaceTempView("v_dim_company_limited")
    return warehouse.spark.table("v_dim_company_limited")


def publish(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish the latest gold release: write the masked table, create or replace all views, return all objects.

    Every object is registered in the catalog under its `catalog_name`. The views are also registered
    as temp views in this session under their unqualified names.
    """
    release = warehouse.gold.ready()
    tables = warehouse.gold.read(release)
    publish_limited(warehouse, tables["dim_company"])
    tables["dim_company_limited"] = warehouse.dim_company_limited.read()
    for database in (GOLD_DATABASE, LIMITED_DATABASE):
        warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, version in release.versions.items():
        _register_view(name, warehouse.gold.table(name), version)
    _register_view("dim_company_limited", warehouse.dim_company_limited)
    for view, table in VIEWS.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {catalog_name(view)} AS SELECT * FROM {catalog_name(table)}"
        )
        tables[table].createOrReplaceTempView(view)
    return tables | {view: warehouse.spark.table(view) for view in VIEWS}


def catalog_name(name: str) -> str:
    """Return the database-qualified name of a published table or view."""
    return f"{LIMITED_DATABASE if VIEWS.get(name, name) == 'dim_company_limited' else GOLD_DATABASE}.{name}"


def _register_view(name: str, table: Table, version: int | None = None) -> None:
    """Register a table version's files as a view; with a catalog table, other sessions would cache a stale location."""
    (folder,) = table.version(version).folders
    quoted_path = quote_identifier(
        Folder(table.spark, f"{table.path}/data/{folder}").uri()
    )
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {catalog_name(name)} AS SELECT * FROM parquet.{quoted_path}"
    )


def profile_columns(objects: dict[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, empty strings and distinct values (except for doubles) per column, in one shuffle."""
    unpivoted_dfs = []
    for name, df in objects.items():
        stack_args = ", ".join(
            f"'{column}', '{dtype}', {_as_text(column, dtype)}"
            for column, dtype in df.dtypes
        )
        # Add a zero-weight row of nulls so that empty objects still appear in the profile.
        padded_df = union_all(
            [
                df.selectExpr("*", "1L AS copies"),
                df.sparkSession.sql("SELECT 0L AS copies"),
            ]
        )
        stack_expr = (
            f"stack({len(df.columns)}, {stack_args}) AS (column_name, data_type, value)"
        )
        unpivoted_dfs.append(
            padded_df.selectExpr(
                f"{literal(name)} AS object_name", stack_expr, "copies"
            )
        )
    group_keys = ["object_name", "column_name", "data_type"]
    return aggregate(
        aggregate(
            union_all(unpivoted_dfs), [*group_keys, "value"], *sum_exprs("copies")
        ),
        group_keys,
        "sum(copies) AS row_cnt",
        "sum(if(value IS NULL, copies, 0)) AS null_cnt",
        "sum(if(value = '', copies, 0)) AS empty_cnt",
        "if(data_type = 'double', NULL, count(value)) AS distinct_cnt",
    )


def _as_text(column: str, dtype: str) -> str:
    """Build a string cast that keeps values distinct in any time zone; doubles become a non-null marker."""
    exprs_by_type = {
        "timestamp": f"string(unix_micros({column}))",
        "double": f"nvl2({column}, 'set', NULL)",
    }
    return exprs_by_type.get(dtype, f"string({column})")


def get_role_objects(warehouse: Warehouse, role: str) -> dict[str, DataFrame]:
    """Return only the published tables and views that a role may read."""
    if role not in ROLES:
        raise ValueError(f"role must be one of {sorted(ROLES)}, not {role!r}")
    tables = warehouse.gold.read() | {
        "dim_company_limited": warehouse.dim_company_limited.read()
    }
    return {name: tables[VIEWS.get(name, name)] for name in ROLES[role]}


def create_role_session(warehouse: Warehouse, role: str) -> SparkSession:
    """Create a new session with only the role's objects registered as temp views."""
    session = warehouse.spark.newSession()
    for name, df in get_role_objects(Warehouse(session, warehouse.root), role).items():
        df.createOrReplaceTempView(name)
    return session


def preview_masked_contacts(dim_company_df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return original and masked values for the first `num_rows` company versions with any contact details."""
    preview_columns = ["company_id", "effective_from", *CONTACT_MASKS]
    with_contacts_df = dim_company_df.where(
        " OR ".join(f"{column} <> ''" for column in CONTACT_MASKS)
    )
    mask_exprs = (
        f"{mask} AS masked_{column}" for column, mask in CONTACT_MASKS.items()
    )
    return (
        with_contacts_df.selectExpr(*preview_columns)
        .orderBy(*preview_columns)
        .limit(num_rows)
        .selectExpr("*", *mask_exprs)
    )


def measure_mask_exposure(dim_company_df: DataFrame) -> DataFrame:
    """Count each contact column's distinct values, and how many stay unmasked or are re-identifiable.

    A value is re-identifiable (singled out) if no other value has the same masked form, so a reader
    with a list of candidates can recover the original.
    """
    stack_args = ", ".join(
        f"{literal(column)}, {column}, {mask}" for column, mask in CONTACT_MASKS.items()
    )
    unpivoted_df = dim_company_df.selectExpr(
        f"stack({len(CONTACT_MASKS)}, {stack_args}) AS (column_name, value, masked)"
    )
    mask_counts_df = aggregate(
        unpivoted_df.where("value <> ''").distinct(),
        ["column_name", "masked"],
        "count(*) AS values_cnt",
        "count_if(value = masked) AS unmasked_cnt",
    )
    singled_out_expr = "count_if(values_cnt = 1) AS singled_out_cnt"
    return aggregate(
        mask_counts_df,
        ["column_name"],
        *sum_exprs("values_cnt", "unmasked_cnt"),
        singled_out_expr,
    )


def company_limited_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the company dimension with masked contact details and return its view."""
    return publish_limited(
        Warehouse.scratch(spark),
        open_star(spark, data_dir, "dim_company")["dim_company"],
    )


def company_contact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five company contacts with original and masked values to spot-check the masking."""
    return preview_masked_contacts(
        open_star(spark, data_dir, "dim_company")["dim_company"]
    )


def contact_mask_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much information the masked contact details still expose to limited analysts."""
    return measure_mask_exposure(
        open_star(spark, data_dir, "dim_company")["dim_company"]
    )


def gold_catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, register it in the catalog, and profile every published column from a separate session."""
    published = publish(build_scratch_warehouse(spark, data_dir))
    reader_session = spark.newSession()
    profile_df = materialize_to_parquet(
        profile_columns(
            {name: reader_session.table(catalog_name(name)) for name in published}
        )
    )
    return spark.read.schema(profile_df.schema).parquet(*profile_df.inputFiles())


def role_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish gold, then list each role's objects, their row counts and whether they expose contacts."""
    access_dfs = []
    for name, df in publish(build_scratch_warehouse(spark, data_dir)).items():
        role_literals = ", ".join(
            literal(role) for role, granted in ROLES.items() if name in granted
        )
        access_dfs.append(
            df.selectExpr(
                f"array({role_literals}) AS readers",
                f"{literal(name)} AS object_name",
                "count(*) AS row_cnt",
                f"{VIEWS.get(name, name) == 'dim_company'} AS shows_contacts",
            )
        )
    return union_all(access_dfs).selectExpr(
        "explode(readers) AS role_name", "* EXCEPT (readers)"
    )
