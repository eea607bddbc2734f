"""The six CRM and ERP feeds, with the declared schemas of their bronze and silver tables."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOAD_TIME_COLUMN = "dwh_create_date"

_BIGINT = LongType()
_INT = IntegerType()
_TEXT = StringType()
_DATE = DateType()


@dataclass(frozen=True)
class Feed:
    """Definition of a dataset delivered by a source system.

    Attributes:
        name: Source system and entity, used to derive table names.
        file_pattern: Glob matching the feed's source file names.
        key: Business key column after cleansing. Not guaranteed to be unique in the source.
        raw_schema: Source schema, with columns in file order.
        clean_schema: Schema after cleansing.
    """

    name: str
    file_pattern: str = field(compare=False, repr=False)
    key: str = field(compare=False, repr=False)
    raw_schema: StructType = field(compare=False, repr=False)
    clean_schema: StructType = field(compare=False, repr=False)

    @property
    def bronze_table(self) -> str:
        """Name of the table that holds the raw rows."""
        return f"bronze_{self.name}"

    @property
    def silver_table(self) -> str:
        """Name of the table that holds the cleansed rows."""
        return f"silver_{self.name}"

    @property
    def silver_schema(self) -> StructType:
        """The cleansed schema with the load timestamp column appended."""
        return extend_schema(self.clean_schema, **{LOAD_TIME_COLUMN: TimestampType()})


# A bronze or silver layer: maps a feed to its DataFrame, either stored or computed on demand.
Layer = Callable[[Feed], DataFrame]


def extend_schema(schema: StructType, **column_types: DataType) -> StructType:
    """Return a copy of the schema with the given columns appended."""
    return StructType([*schema, *_build_schema(**column_types)])


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _build_feed(
    name: str,
    file_pattern: str,
    key: str,
    raw: StructType,
    clean: StructType | None = None,
) -> Feed:
    return Feed(name, file_pattern, key, raw, clean or raw)


CUSTOMERS = _build_feed(
    "crm_cust_info",
    "cust_info*.csv",
    key="cst_id",
    raw=_build_schema(
        cst_id=_BIGINT,
        cst_key=_TEXT,
        cst_firstname=_TEXT,
        cst_lastname=_TEXT,
        cst_marital_status=_TEXT,
        cst_gndr=_TEXT,
        cst_create_date=_DATE,
    ),
)

PRODUCTS = _build_feed(
    "crm_prd_info",
    "prd_info*.csv",
    key="prd_key",
    raw=_build_schema(
        prd_id=_BIGINT,
        prd_key=_TEXT,
        prd_nm=_TEXT,
        prd_cost=_INT,
        prd_line=_TEXT,
        prd_start_dt=_DATE,
        prd_end_dt=_DATE,
    ),
    clean=_build_schema(
        prd_id=_BIGINT,
        cat_id=_TEXT,
        prd_key=_TEXT,
        prd_nm=_TEXT,
        prd_cost=_INT,
        prd_line=_TEXT,
        prd_start_dt=_DATE,
        prd_end_dt=_DATE,
    ),
)

SALES = _build_feed(
    "crm_sales_details",
    "sales_details*.csv",
    key="sls_ord_num",
    raw=_build_schema(
        sls_ord_num=_TEXT,
        sls_prd_key=_TEXT,
        sls_cust_id=_BIGINT,
        sls_order_dt=_INT,
        sls_ship_dt=_INT,
        sls_due_dt=_INT,
        sls_sales=_INT,
        sls_quantity=_INT,
        sls_price=_INT,
    ),
    clean=_build_schema(
        sls_ord_num=_TEXT,
        sls_prd_key=_TEXT,
        sls_cust_id=_BIGINT,
        sls_order_dt=_DATE,
        sls_ship_dt=_DATE,
        sls_due_dt=_DATE,
        sls_sales=_BIGINT,
        sls_quantity=_INT,
        sls_price=_BIGINT,
    ),
)

DEMOGRAPHICS = _build_feed(
    "erp_cust_az12",
    "CUST_AZ12*.csv",
    key="cid",
    raw=_build_schema(cid=_TEXT, bdate=_DATE, gen=_TEXT),
)

LOCATIONS = _build_feed(
    "erp_loc_a101",
    "LOC_A101*.csv",
    key="cid",
    raw=_build_schema(cid=_TEXT, cntry=_TEXT),
)

CATEGORIES = _build_feed(
    "erp_px_cat_g1v2",
    "PX_CAT_G1V2*.csv",
    key="id",
    raw=_build_schema(id=_TEXT, cat=_TEXT, subcat=_TEXT, maintenance=_TEXT),
)

FEEDS = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)
