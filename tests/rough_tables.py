"""Generate small synthetic input tables with a high rate of edge cases.

Low-cardinality values produce key collisions, timestamp ties and shared interval boundaries.
Timestamps cluster around month ends, a year end and a DST transition; some have fractional seconds.
"""

from collections.abc import Callable, Collection
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from frostdock.sources.schemas import INPUT_SCHEMAS
from tests.building import make_arrow_table

SHIFT_STARTS = [
    *[datetime(2022, 9, 29, 22)] * 4,
    datetime(2022, 8, 31, 22),
    datetime(2022, 3, 13, 1),
    datetime(2021, 12, 31, 22),
    datetime(2021, 9, 30, 22),
]
LOGINS = [
    "ANN",
    "ANN  ",
    " ANN",
    "ann",
    "ZOË",
    "AUTOLOC ",
    "AUTOLOC2",
    "System",
    "",
    "\tANN",
]
PLANTS = [130, 145]
CUSTOMERS = [0, 1, 1, 2, 3]
LOCATIONS = ["A", "A ", "B", "C", "F", "G", "X"]
WMS_CODES = "BP BP BP BP PL RO BR BR LU SP PW BK LP OP RP PA bp".split()
EWM_CODES = [
    (code, 198) for code in "BP BP BP PL BK PW BL SP RP OP BR LU CC".split()
] + [(code, 155) for code in "BP OP SP RP BR".split()]
PACKED_DATES = [
    220721,
    220722,
    220723,
    220313,
    220929,
    220930,
    221001,
    2207219,
    220230,
    0,
    -1,
]
PACKED_TIMES = [0, 905, 23000, 120000, 120000, 235959, 235960, 240000]


class DirtyTableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice

    def rows(
        self, count: int, make_row: Callable[[int], dict], filled: Collection = ()
    ) -> list[dict]:
        """Generate ``count`` rows, randomly nulling columns not listed in ``filled``."""
        return [
            {
                name: value
                for name, value in make_row(n).items()
                if name in filled or self.chance(0.97)
            }
            for n in range(count)
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.random.choices(rows, k=len(rows) // 10)
        return self.random.sample(rows_with_duplicates, len(rows_with_duplicates))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def moment(self) -> datetime:
        return self.pick(SHIFT_STARTS) + self.offset(range(0, 240, 15))

    def offset(self, minutes: Collection[int]) -> timedelta:
        return timedelta(
            minutes=self.pick(minutes), seconds=self.pick([0, 0, 0, 59, 0.25, -0.5])
        )

    def span(self, start_col: str, end_col: str, start: datetime | None = None) -> dict:
        start = start or self.moment()
        duration = self.offset([0, 15, 15, 15, 30, 30, 60, 60, 120, 1440, 1441, -15])
        return {start_col: start, end_col: start + duration}

    def task_key(self, task_index: int) -> dict:
        """Build a composite task key. Task IDs repeat across plants and customers."""
        plant = PLANTS[task_index % 2]
        customer = CUSTOMERS[task_index % 5]
        return {"task_id": task_index % 45, "plant_id": plant, "customer_id": customer}

    def login(self, default_index: int) -> str:
        return LOGINS[default_index % 7] if self.chance(0.9) else self.pick(LOGINS)

    def task_history(self) -> list[dict]:
        def make_task(_: int) -> dict:
            task_index = self.pick(range(60))
            return {
                **self.task_key(task_index),
                **self.span("lock_datetime", "quantity_datetime"),
                "qualifier_type": self.pick(WMS_CODES),
                "user_name": self.login(task_index),
                "ticket_id": self.pick([1, 2]),
                "license": self.pick(["L1", "L1 ", "L2", "L3", ""]),
                "lock_date": 1,
                "quantity_time": self.pick([1, 2]),
                "from_location": self.pick(LOCATIONS[:-1]),
                "to_location": self.pick(LOCATIONS[1:]),
                "actual_quantity": self.pick([-5, 0, 10, 10, 20, 40]),
            }

        tasks = self.rows(700, make_task)
        varied_cols = ("ticket_id", "quantity_time", "lock_time", "actual_quantity")
        return self.with_copies(
            tasks + [{**row, self.pick(varied_cols): 7} for row in tasks[:100]]
        )

    def task_details(self) -> list[dict]:
        def make_task_line(_: int) -> dict:
            task_index = self.pick(range(60))
            return {
                **self.task_key(task_index),
                **self.span("lock_datetime", "quantity_datetime"),
                "user_id": self.login(task_index),
                "sequence_number": self.pick([1, 2]),
                "qualifier_id": self.pick(["BP", "BP", "BP", "PL", "PW"]),
                "product_id": self.pick(["P1", "P1", "P2", "P2 ", "Ü3", "p4"]),
                "quantity": self.pick([40, 40, 12]),
                "lock_date": 1,
            }

        return self.with_copies(self.rows(500, make_task_line))

    def master_data(self) -> list[dict]:
        go_lives = [
            (130, date(2021, 9, 30)),
            (145, date(2022, 8, 31)),
            (130, date(2022, 3, 13)),
        ]
        go_lives += [(160, None), (None, date(2021, 1, 1))]
        qualifiers = [
            ("A", "ST"),
            ("A", "PK"),
            ("B", "ST"),
            ("C", None),
            ("F", "BL"),
            ("G", "BL"),
        ]
        records_by_type = {
            "PLANT": [
                {"plant_id": plant, "ewm_go_live_date": day} for plant, day in go_lives
            ],
            "CODE": [
                {"detail_code": code, "master_code_sysid": n} for code, n in EWM_CODES
            ],
            "CUSTOMER": [
                {"customer_id": customer, "guideline": guideline}
                for customer, guideline in [
                    (1, "RF051D "),
                    (1, None),
                    (2, "RF051D"),
                    (3, "rf051d"),
                ]
            ],
            "LOCATION": [
                {"plant_id": plant, "location_id": location, "qualifier": qualifier}
                for plant in (*PLANTS, None)
                for location, qualifier in [*qualifiers, (self.pick(["G", None]), "ST")]
            ],
            "PRODUCT": [
                {
                    "customer_id": customer,
                    "product_id": product,
                    "pallet_factor": factor,
                }
                for customer in CUSTOMERS
                for product, factor in [
                    ("P1", 40),
                    ("P2", 40),
                    ("P2", 12),
                    ("Ü3", None),
                ]
            ],
            "EWM_PRODUCT": [
                {"plant_id": plant, "pallet_factor": factor}
                for plant, factor in [
                    (130, 40),
                    (130, 40),
                    (130, 12),
                    (145, 40),
                    (145, 12),
                ]
            ],
        }
        return [
            {"sysid": 100 * type_index + n, "record_type": record_type, **row}
            for type_index, (record_type, rows) in enumerate(records_by_type.items())
            for n, row in enumerate(rows)
        ]

    def warehouse_of_task(self, task_sysid: int) -> int:
        return (0, 0, 0, 1, 1, 2, 0, 1, 3, 4, 101)[task_sysid % 11]

    def ewm_task_header(self) -> list[dict]:
        def make_header(n: int) -> dict:
            userid = self.pick(range(7))
            return {
                **self.span("task_lock_timestamp", "task_completion_timestamp"),
                "task_number_sysid": n,
                "task_number": self.pick(range(60)),
                "warehouse_sysid": self.warehouse_of_task(n),
                "userid": userid,
                "login_user_name": self.login(userid),
                "task_type_sysid": 100 + self.pick(range(len(EWM_CODES) + 1)),
                "task_status_sysid": self.pick([0, 100, 101]),
                "to_location_sysid": self.pick([100, 300, 302]),
            }

        headers = self.rows(700, make_header, filled=["task_number_sysid"])
        rekeyed_duplicates = [
            {**row, "task_number_sysid": 704 + n} for n, row in enumerate(headers[:90])
        ]
        return headers + rekeyed_duplicates

    def ewm_task_details(self) -> list[dict]:
        def make_detail(n: int) -> dict:
            task_sysid = n // 4 if self.chance(0.9) else self.pick(range(8))
            return {
                **(
                    self.span("scanned_timestamp", "completion_timestamp")
                    if n % 3
                    else {}
                ),
                "detail_sysid": n,
                "detail_type": self.pick(["PICK", "PICK", "PUTAWAY", "RP", "MISC"]),
                "task_number_sysid": task_sysid,
                "warehouse_sysid": (
                    self.warehouse_of_task(task_sysid) if self.chance(0.95) else 1
                ),
                "customer_sysid": self.pick([200, 201, 202, 300]),
                "pick_task_detail_sysid": n + self.pick([-1, 1]),
                "picked_quantity": self.pick([40, 12, 5, 5]),
            }

        return self.rows(3200, make_detail, filled=["detail_sysid", "detail_type"])

    def wages(self) -> list[dict]:
        def make_pay_line(_: int) -> dict:
            return {
                "employee_id": self.pick([1, 2]),
                "process_level": self.pick([*PLANTS, 160]),
                "person_end_date": self.moment().date(),
                "dst_account": self.pick([5010, 5020]),
                "dst_sub_acct": 1,
                "wage_amount": self.pick([Decimal("812.35"), Decimal("-40.01"), None]),
                "rf_user": self.pick(LOGINS),
                "ewm_userid": self.pick(range(7)),
            }

        return self.with_copies(self.rows(120, make_pay_line))

    def landed(
        self, count: int, make_row: Callable[[int], dict], twin: dict
    ) -> list[dict]:
        """Generate rows for six landing files, each with ``count`` distinct keys.

        Some files also get a duplicate-key row: their first row with the ``twin`` overrides.
        """
        rows = []
        for file_index in range(6):
            file_rows = [
                make_row(key) for key in self.random.sample(range(count * 2), count)
            ]
            file_rows = self.rows(count, file_rows.__getitem__)
            file_rows += [{**file_rows[0], **twin}] * self.pick([0, 1, 1])
            rows += [
                {**row, "dl_file_name": f"part {file_index}.parquet"}
                for row in file_rows
            ]
        return rows

    def order_feed(self) -> list[dict]:
        def make_order_line(key: int) -> dict:
            return {
                "hspnt": PLANTS[key % 2],
                "hscus": CUSTOMERS[key % 5],
                "hstic": key % 7,
                "hslot": key % 9,
                "hsltx": "  ",
                "hsqty": self.pick([-1, 5, 10]),
                "hssce": self.pick([20, 20, 20, 20, 20, 19, 0]),
                "hssdt": 220929 if self.chance(0.8) else self.pick(PACKED_DATES),
                "hsmdte": self.pick(PACKED_DATES),
                "hstime": self.pick(PACKED_TIMES),
                "rrn": key,
                "sourcedbms": "DB1",
            }

        # A seventh digit changes the packed key but decodes to the same value.
        return self.with_copies(
            self.landed(40, make_order_line, twin={"hssdt": 2209291})
        )

    def move_feed(self) -> list[dict]:
        def make_move(key: int) -> dict:
            return {
                "hlpnt": PLANTS[key % 2],
                "hlcus": CUSTOMERS[key % 5],
                "hllot": key % 31,
                "hlltx": "  ",
                "hlloc": LOCATIONS[key % 7],
                "hlqty": self.pick([5, 10]),
                "hllic": f"L{key % 23}",
                "hlpid": self.pick([None, " ", f"B{self.pick(range(60))}"]),
                "hlref": f"L{self.pick(range(26))}",
                "hltql": self.pick(["01", "01", "02", "05", "09"]),
                "hlmdte": self.pick(PACKED_DATES),
                "hltime": self.pick(PACKED_TIMES),
                "hlmpgm": self.pick(["RF1", "RF1 "]),
                "rrn": key % 3,
                "sourcedbms": "DB1",
            }

        return self.landed(90, make_move, twin={"hlqty": 1})

    def captured(self, count: int, make_row: Callable[[], dict]) -> list[dict]:
        def make_cdc_record(n: int) -> dict:
            return {
                **make_row(),
                "extract_name": ("base", "backup")[n % 2],
                "dtl__capxrrn": n // 2,
                "dtl__capxaction": self.pick(["I", "U", "U", "D", "d"]),
                "sourcedbms": "DB1",
                "cdc_ins_dt": self.moment(),
            }

        return self.with_copies(
            self.rows(count, make_cdc_record, filled=["extract_name", "dtl__capxrrn"])
        )

    def lot(self) -> int:
        """Draw a lot number from a skewed distribution, so most lots have few versions."""
        return self.pick(range(self.pick([1, 30])))

    def inventory_feed(self) -> list[dict]:
        def make_version() -> dict:
            return {
                "inpnt": self.pick(PLANTS),
                "incus": self.pick([1, 2]),
                "inlot": self.lot(),
                "inltx": "  ",
                "inrec": self.pick([1, 2]),
                "inprd": self.pick(["P1", "P2"]),
                "inhld": self.pick([None, "H"]),
                "inonh": self.pick([-5, 10, 10, 20]),
                "innwt": Decimal("12.3456"),
                "incen": self.pick([20, 20, 20, 15, 99, 100, 0]),
                "indte": self.pick(PACKED_DATES),
                "inrce": self.pick([19, 20]),
                "inrdt": self.pick([50101, 991231, 229, 220721]),
                "inmdte": self.pick(PACKED_DATES),
                "intime": self.pick(PACKED_TIMES),
            }

        return self.captured(500, make_version)

    def locate_feed(self) -> list[dict]:
        def make_position() -> dict:
            return {
                "lopnt": self.pick(PLANTS),
                "locus": self.pick([1, 2]),
                "lolot": self.lot(),
                "loltx": "  ",
                "lolic": self.pick(["L1", "L1 "]),
                "loloc": self.pick(["A", "B"]),
                "loqty": self.pick([10, None]),
                "lomdte": self.pick(PACKED_DATES),
                "lotime": self.pick(PACKED_TIMES),
            }

        return self.captured(800, make_position)

    def expenses(self) -> list[dict]:
        amount_cols = [name for name in INPUT_SCHEMAS["expenses"] if "_amount_" in name]
        amounts = [
            None,
            Decimal("0.00"),
            Decimal("-7.07"),
            Decimal("9999999999999999.99"),
        ]

        def make_account(_: int) -> dict:
            return {
                **{column: self.pick(amounts) for column in amount_cols},
                "plant_id": self.pick(PLANTS),
                "department": self.pick(["DOCK", "DOCK ", None]),
                "gl_company": 1,
                "account_unit": "U",
                "account": self.pick([5010, 6000]),
                "sub_account": 0,
                "fiscal_year": self.pick([2019, 2021, 2022]),
            }

        return self.with_copies(self.rows(60, make_account))

    def image_tasks(self) -> list[dict]:
        confidences = [0.0, 0.1, 0.3, 0.7, 0.95, 1.0, 1.5, float("inf")]
        boundary_times = [
            datetime(2022, 8, 28),
            datetime(2022, 10, 1),
            datetime(2022, 10, 1, 0, 0, 1),
        ]

        def make_image_task(_: int) -> dict:
            return {
                "image_id": f"I{self.pick(range(30))}",
                "plant_id": self.pick(PLANTS),
                "created_date": (
                    self.pick(boundary_times) if self.chance(0.3) else self.moment()
                ),
                "lpn": self.pick(["L1", "L2", "L9"]),
                "notes": self.pick(["", 'made up\n"note"']),
                "case_count": self.pick([40, 12]),
                "analysis_case_count": self.pick([40, 38, -1]),
                "case_count_accepted": self.pick([0, 1, 1, 2, None]),
                "analysis_pallet_type": self.pick(["WHITE", "WHITE", "white", "BLUE"]),
                "layers_confidence": self.pick(confidences),
                "cases_per_layer_confidence": self.pick(confidences),
            }

        return self.with_copies(self.rows(300, make_image_task))


def write_dirty_tables(output_dir: Path, seed: int) -> None:
    generator = DirtyTableGenerator(seed)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, getattr(generator, name)()),
            output_dir / f"{name}.parquet",
        )
