"""Schemas of the four WMS feeds and their column mappings to the fact tables."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from frostdock.functions.packed import decode_packed_date, decode_packed_timestamp

# Column names and their Spark SQL types, in table order.
Schema = dict[str, str]

MAINTENANCE_TIME_COLUMN = "last_maintenance_datetime"

# Extracts of a CDC feed: the initial load, and a later snapshot of the source.
BASE_EXTRACT = "base"
BACKUP_EXTRACT = "backup"

LANDING_AUDIT_SCHEMA: Schema = {"dl_ins_dt": "timestamp_ntz", "dl_ins_usr": "string"}

CDC_ENVELOPE_SCHEMA: Schema = {
    "dtl__capxrestart1": "string",
    "dtl__capxrestart2": "string",
    "dtl__capxuow": "string",
    "dtl__capxuser": "string",
    "dtl__capxtimestamp": "string",
    "dtl__capxaction": "string",
    "dtl__capxcasdelind": "string",
    "dtl__capxrrn": "bigint",
}

CDC_AUDIT_SCHEMA: Schema = {
    "cdc_ins_dt": "timestamp_ntz",
    "cdc_ins_usr": "string",
    "cdc_upd_dt": "timestamp_ntz",
    "cdc_upd_usr": "string",
}

AUDIT_SCHEMA: Schema = {
    "cdw_ins_dt": "timestamp_ntz",
    "cdw_ins_usr": "string",
    "cdw_upd_dt": "timestamp_ntz",
    "cdw_upd_usr": "string",
}


@dataclass(frozen=True)
class Feed:
    """Definition of a feed extracted from the source system.

    Attributes:
        name: Name of the feed's landing directory and of the table that archives all its rows.
        fields: Landing column name -> (fact column name, SQL type).
        key: Fact columns that uniquely identify a row.
        packed_dates: Decoded date column -> its (century, packed date) fact columns.
        maintenance_date: Fact column holding a row's packed last-modified date.
        captured: Whether rows come from change data capture (CDC) and include the CDC envelope.
    """

    name: str
    fields: dict[str, tuple[str, str]]
    key: tuple[str, ...]
    packed_dates: dict[str, tuple[str, str]] = field(default_factory=dict)
    maintenance_date: str = "last_maintenance_date"
    captured: bool = False

    @property
    def landing_layout(self) -> Schema:
        data_schema = {name: sql_type for name, (_, sql_type) in self.fields.items()}
        cdc_schema = (
            {**CDC_ENVELOPE_SCHEMA, **CDC_AUDIT_SCHEMA} if self.captured else {}
        )
        return {
            **data_schema,
            "sourcedbms": "string",
            **cdc_schema,
            **LANDING_AUDIT_SCHEMA,
        }

    @property
    def staging_layout(self) -> Schema:
        """Staging schema. Always includes the full CDC envelope, even for non-CDC feeds."""
        return {
            "dl_file_name": "string",
            **self.landing_layout,
            **CDC_ENVELOPE_SCHEMA,
            **CDC_AUDIT_SCHEMA,
            **AUDIT_SCHEMA,
            "source_system": "string",
        }

    @property
    def delivered_layout(self) -> Schema:
        """Fact columns populated by the feed. Each decoded date follows its packed column."""
        packed_to_decoded = {
            packed_col: name for name, (_, packed_col) in self.packed_dates.items()
        }
        data_schema: Schema = {}
        for name, sql_type in self.fields.values():
            data_schema[name] = sql_type
            if name in packed_to_decoded:
                data_schema[packed_to_decoded[name]] = "date"
        lineage_schema = {"sourcedbms": "string", "source_system": "string"}
        return {
            **data_schema,
            MAINTENANCE_TIME_COLUMN: "timestamp_ntz",
            **lineage_schema,
            **CDC_AUDIT_SCHEMA,
            **LANDING_AUDIT_SCHEMA,
        }

    @property
    def fact_layout(self) -> Schema:
        return {**self.delivered_layout, **AUDIT_SCHEMA}

    def decode(self, df: DataFrame) -> DataFrame:
        """Rename landing columns to their fact table names and add the decoded dates."""
        renamed_df = df.toDF(
            *(self.fields.get(name, (name,))[0] for name in df.columns)
        )
        decoded_dates = {
            name: decode_packed_date(*source_cols)
            for name, source_cols in self.packed_dates.items()
        }
        maintenance_ts = decode_packed_timestamp(
            self.maintenance_date, "last_maintenance_time"
        )
        return renamed_df.withColumns(
            {**decoded_dates, MAINTENANCE_TIME_COLUMN: maintenance_ts}
        )


ORDER_FEED = Feed(
    name="order_feed",
    fields={
        "hspnt": ("plant_id", "bigint"),
        "hscus": ("customer_id", "bigint"),
        "hstic": ("ticket_id", "bigint"),
        "hslot": ("lot_id", "bigint"),
        "hsltx": ("lot_extended_id", "string"),
        "hsqty": ("quantity", "bigint"),
        "hsdif": ("difference_flag", "string"),
        "hssce": ("ship_century", "int"),
        "hssdt": ("ship_date_numeric", "int"),
        "hsflg": ("indicator_flag", "string"),
        "hstwt": ("take_weight_flag", "string"),
        "hssts": ("status_flag", "string"),
        "rrn": ("rrn", "bigint"),
        "hstime": ("last_maintenance_time", "int"),
        "hsmdte": ("last_maintenance_date", "int"),
        "hsmpgm": ("last_maintenance_program", "string"),
    },
    key=(
        "plant_id",
        "customer_id",
        "ticket_id",
        "lot_id",
        "lot_extended_id",
        "ship_date",
        "rrn",
        "sourcedbms",
    ),
    packed_dates={"ship_date": ("ship_century", "ship_date_numeric")},
)

# The misspelled "last_matinenance_date" is kept because location history consumers use that name.
MOVE_FEED = Feed(
    name="move_feed",
    fields={
        "hlpnt": ("plant_id", "bigint"),
        "hlcus": ("customer_id", "bigint"),
        "hllot": ("lot_id", "bigint"),
        "hlltx": ("extended_lot_id", "string"),
        "hlloc": ("location_id", "string"),
        "hlqty": ("location_quantity", "bigint"),
        "hllic": ("license_id", "string"),
        "hlpid": ("pallet_id", "string"),
        "hlref": ("reference_id", "string"),
        "hltql": ("qualifier", "string"),
        "hlsts": ("status_flag", "string"),
        "rrn": ("rrn", "bigint"),
        "hltime": ("last_maintenance_time", "int"),
        "hlmdte": ("last_matinenance_date", "int"),
        "hlmpgm": ("last_maintenance_program", "string"),
    },
    key=(
        "plant_id",
        "customer_id",
        "lot_id",
        "extended_lot_id",
        "location_id",
        "license_id",
        "rrn",
        "sourcedbms",
    ),
    maintenance_date="last_matinenance_date",
)

INVENTORY_FEED = Feed(
    name="inventory_feed",
    fields={
        "inpnt": ("plant_id", "bigint"),
        "incus": ("customer_id", "bigint"),
        "ingrp": ("group_id", "string"),
        "inlot": ("lot_id", "bigint"),
        "inltx": ("lot_extended_id", "string"),
        "incom": ("commodity_id", "string"),
        "inprd": ("product_id", "string"),
        "inbcd": ("brand_id", "string"),
        "inhwr": ("received_method_id", "string"),
        "inhsw": ("warehouse_stored_method_id", "string"),
        "inhws": ("stored_method_id", "string"),
        "insrt": ("storage_cost_rate", "decimal(18,4)"),
        "inhwh": ("handled_method_id", "string"),
        "inhrt": ("handling_cost_rate", "decimal(18,4)"),
        "inhrr": ("recurring_cost_method_id", "string"),
        "inrrt": ("recurring_cost_rate", "decimal(18,4)"),
        "intis": ("transfer_flag", "string"),
        "inrsv": ("reserved_quantity", "bigint"),
        "inhld": ("hold_code", "string"),
        "inbto": ("bill_to_id", "bigint"),
        "incen": ("expiration_century", "int"),
        "indte": ("expiration_date_numeric", "int"),
        "inpfx": ("pull_sequence_id", "string"),
        "inpsq": ("pull_sequence", "string"),
        "incdt": ("code_date", "string"),
        "intwt": ("take_weight_flag", "string"),
        "inrec": ("receipt_id", "bigint"),
        "inrce": ("received_century", "int"),
        "inrdt": ("received_date_numeric", "int"),
        "intmp": ("received_temperature", "decimal(18,4)"),
        "inobt": ("exit_blast_freeze_temperature", "decimal(18,4)"),
        "inpfa": ("pallet_factor", "bigint"),
        "inbpf": ("billing_pallet_factor", "bigint"),
        "inorg": ("quantity_originally_received", "bigint"),
        "inonh": ("quantity_on_hand", "bigint"),
        "inono": ("quantity_on_order", "bigint"),
        "inopn": ("open_inventory_flag", "string"),
        "innwt": ("net_weight", "decimal(18,4)"),
        "intar": ("tare", "decimal(18,4)"),
        "incub": ("cube_size", "decimal(18,4)"),
        "inuwt": ("unit_weight", "decimal(18,4)"),
        "inver": ("version_number", "int"),
        "insts": ("status_flag", "string"),
        "intime": ("last_maintenance_time", "int"),
        "inmdte": ("last_maintenance_date", "int"),
        "inmpgm": ("last_maintenance_program", "string"),
    },
    key=(
        "plant_id",
        "customer_id",
        "lot_id",
        "lot_extended_id",
        "receipt_id",
        "sourcedbms",
    ),
    packed_dates={
        "expiration_date": ("expiration_century", "expiration_date_numeric"),
        "received_date": ("received_century", "received_date_numeric"),
    },
    captured=True,
)

LOCATE_FEED = Feed(
    name="locate_feed",
    fields={
        "lopnt": ("plant_id", "bigint"),
        "locus": ("customer_id", "bigint"),
        "lolot": ("lot_id", "bigint"),
        "loltx": ("lot_extended_id", "string"),
        "loloc": ("location_id", "string"),
        "loqty": ("location_quantity", "bigint"),
        "lolic": ("license_id", "string"),
        "lopid": ("pallet_id", "string"),
        "lotyp": ("location_type", "string"),
        "losts": ("status_flag", "string"),
        "lotime": ("last_maintenance_time", "int"),
        "lomdte": ("last_maintenance_date", "int"),
        "lompgm": ("last_maintenance_program", "string"),
    },
    key=(
        "plant_id",
        "customer_id",
        "lot_id",
        "lot_extended_id",
        "license_id",
        "sourcedbms",
    ),
    captured=True,
)
