"""Random input tables sampled from small value pools, so that ties, duplicates and boundary values are common.

All ids, names and addresses, and the deliberately malformed export lines, are synthetic test data.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from pyspark.sql.types import DecimalType

from loanreach.functions.conversion import Bit, Date, DateTime, FieldType, Number
from loanreach.sources.declared import DECLARED_TABLES

PLACEHOLDER_RUT = 999_999_999
VALID_RUTS = [1, 7, 10000013, 12345678, *range(5_000_001, 5_000_045)]
INVALID_RUT_NUMBERS = [None, 0, -7, 1_000_000_000]
INVALID_RUT_TEXTS = [
    "",
    " ",
    "0",
    "0-0",
    "abc",
    "12 345",
    "7-",
    "-7",
    "7-KK",
    "7\n",
    "\t7",
    "７",
    "1000000000",
    "1e3",
]
SEGMENTS = ["PRIVADOS"] * 5 + [
    "privados ",
    "Pensionados",
    "PENSIONADOS",
    "cesantía",
    " PRIVADOS",
    "",
    "TYPO",
    None,
]
PERIODS = [
    202310,
    202312,
    202401,
    202401,
    202402,
    202402,
    202403,
    202403,
    0,
    202413,
    20240101,
    -202401,
]
CHANNELS = ["SMS", "SMS", "MAIL", "MAIL", "CALL", "sms ", "Mail", " SMS", "", "A>B"]
CONCEPTS = ["SALUD", "salud ", "EDUCACIÓN", "CONSUMO", "", None]
OFFICES = ["Centro", "CENTRO ", "Ñuñoa", " Centro", "", None]
NAMES = ["Ana  Pérez", " ANA PÉREZ ", "Ana Perez", "Luis Soto", "luis soto", " ", None]
AMOUNTS = [
    "100.00",
    "100.00",
    "2500000.55",
    "0.01",
    "0.00",
    "-100.00",
    "9999999999999.99",
    None,
]
INT_DATES = [
    20240115,
    20240115,
    20240101,
    20240131,
    20240201,
    20240229,
    20231220,
    20230229,
    0,
    -1,
    240115,
    None,
]
INT_FLAGS = [0, 0, 1, 1, 2, -1, None]
BITS = [True, True, False, None]

# Raw field values per type: (valid values, edge cases that mostly fail conversion).
INTEGER_TEXTS = (
    ["1", "2", " 3 ", "+2", "0003", "-0"],
    [
        "32768",
        "-32768",
        "2147483648",
        "9223372036854775808",
        "0" * 50 + "7",
        "7.0",
        "1e3",
        " ",
        "+",
        "7\t",
        "٧",
    ],
)
DECIMAL_TEXTS = (
    ["1.005", "-1.005", ".5", "5.", "+7", " 2.50 ", "0." + "4" * 50],
    [
        "999999999.5",
        "9999999999999.995",
        "9999999999999.994",
        "1" * 45,
        ".",
        "1.2.3",
        "1,5",
        "1e2",
        "NaN",
    ],
)
BIT_TEXTS = (
    ["0", "1", "-1", "2", "+00", "TRUE", " false ", "9" * 30],
    ["t", "si", " ", "1.0", "falſe", "1\n"],
)
DATE_TEXTS = (
    ["2024-02-29", " 1900-01-01 ", "1753-01-01", "9999-12-31"],
    [
        "2023-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "2024-1-5",
        "20240105",
        "2024-01-05 00:00:00",
    ],
)
DATETIME_TEXTS = (
    [
        "2023-09-03",
        "2023-09-03 00:30:00",
        "2024-01-31T23:59:59.999",
        "2024-01-05 10:00:00.5",
    ]
    + [f"1960-01-05 10:00:00.12{digit}" for digit in range(10)],
    [
        "1752-12-31 23:59:59.998",
        "1752-12-31 23:59:59.999",
        "9999-12-31 23:59:59.999",
        "2024-01-05 24:00:00",
    ]
    + [
        "2024-01-05 10:00",
        "2024-01-05 10:00:60",
        "2024-01-05 10:00:00.",
        "2024-01-05 10:00:00Z",
        "2023-02-29",
    ],
)


class _RandomDataGenerator(Random):
    def person(self) -> int:
        return PLACEHOLDER_RUT if self.random() < 0.3 else self.choice(VALID_RUTS)

    def number(self, rut: int) -> int | None:
        return self.choice(INVALID_RUT_NUMBERS) if self.random() < 0.1 else rut

    def spelling(self, rut: int) -> str:
        if self.random() < 0.1:
            return self.choice(INVALID_RUT_TEXTS)
        digits = self.choice(
            [str(rut), str(rut), f"00{rut}", f"{rut:,}".replace(",", ".")]
        )
        return (
            self.choice(["", "", " ", ". "])
            + digits
            + self.choice(["", "", "-5", "-k", "K", "  "])
        )

    def email(self) -> str | None:
        address = f"box{self.randrange(400)}@example.com"
        return self.choice([address, f" {address.upper()} ", None, None, None, "", " "])

    def day(self) -> date:
        return date(2024, 1, 1) + timedelta(
            self.choice([-120, -30, -1, 0, 3, 4, 7, 8, 14, 30, 31, 37, 60, 61, 90])
        )

    def time(self) -> datetime | None:
        offset = self.choice(
            [timedelta(0)] * 3 + [timedelta(microseconds=1), timedelta(microseconds=-1)]
        )
        hours = timedelta(hours=self.choice([0, 0, 0, 13]))
        return (
            None
            if self.random() < 0.08
            else datetime.combine(self.day(), datetime.min.time()) + offset + hours
        )

    def amount(self) -> Decimal | None:
        return (text := self.choice(AMOUNTS)) and Decimal(text)

    def field(self, field_type: FieldType, error_rate: float) -> str:
        if isinstance(field_type, Number):
            valid, edge_cases = (
                DECIMAL_TEXTS
                if isinstance(field_type.spark_type, DecimalType)
                else INTEGER_TEXTS
            )
        elif isinstance(field_type, Bit | Date | DateTime):
            valid, edge_cases = {
                Bit: BIT_TEXTS,
                Date: DATE_TEXTS,
                DateTime: DATETIME_TEXTS,
            }[type(field_type)]
        else:
            length = field_type.length or 20
            valid = ["7", "k", "K ", "ñ" * length + "  ", "😀" * length]
            edge_cases = [
                "x" * length + "y",
                "x" * length + "\t",
                " ",
                '"a,b\\',
                "sms",
                "NULL",
                "a\nb",
            ]
        return (
            self.choice([*edge_cases, "", ""])
            if self.random() < error_rate
            else self.choice(valid)
        )


def _generate_export_lines(rng: _RandomDataGenerator) -> list[tuple]:
    lines = []
    for batch_id in range(-3, 220):
        table_name = rng.choice(
            [*DECLARED_TABLES, *["contacts"] * 6, "Contacts", "unknown_table", "", None]
        )
        table, error_rate = DECLARED_TABLES.get(
            table_name, DECLARED_TABLES["members"]
        ), rng.choice([0, 0, 0.1, 0.5])
        for _ in range(rng.randint(1, 8 if error_rate else 3)):
            text = "|".join(rng.field(field.type, error_rate) for field in table.fields)
            if rng.random() < error_rate / 3:
                text = rng.choice([None, "", text + "|", text.partition("|")[2]])
            lines.append((batch_id, table_name, text))
    lines += [(300, "members", "202403|7|x|1")] * 2 + [
        (301, "channels", text) for text in ("9|sms ", "8|SMS")
    ]
    rng.shuffle(lines)
    return [(index * 3 - 10, *line) for index, line in enumerate(lines)]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    choice = rng.choice
    employers = range(76_000_001, 76_000_030)
    roster_ids = [None, *range(7000, 7008)]

    def make_member() -> tuple:
        limit = choice([None, 0, -(2**31), 1, 500, 500, 900, 900, 2**31 - 1])
        office = choice([None, 1, 1, 2])
        employer = rng.number(choice(employers))
        return (
            choice(PERIODS),
            rng.number(rng.person()),
            choice(SEGMENTS),
            limit,
            office,
            employer,
            rng.email(),
        )

    def make_campaign(cmp_id: int) -> tuple:
        start_date = 20240200 + cmp_id if cmp_id % 3 == 0 else choice(INT_DATES)
        details = (
            cmp_id,
            f"Campaña {cmp_id}",
            choice(CONCEPTS),
            start_date,
            choice(INT_DATES),
        )
        planned = choice([None, 0, -5, 3, 10, 20])
        return (
            *details,
            *rng.choices(INT_FLAGS, k=3),
            None,
            choice(CONCEPTS),
            planned,
            *rng.choices(roster_ids, k=3),
        )

    def make_activity() -> tuple:
        action_date = (
            int(rng.day().strftime("%Y%m%d"))
            if rng.random() < 0.8
            else choice(INT_DATES)
        )
        opened, bounced, clicked, sent = rng.choices(INT_FLAGS, k=4)
        flags = opened, choice(INT_FLAGS + [0] * 60), bounced, clicked, sent
        rut = choice([None] + [rng.spelling(rng.person())] * 20)
        return (
            rng.randrange(7000, 7010),
            rut,
            action_date,
            *flags,
            choice([None, rng.day(), rng.day()]),
        )

    def make_contact() -> tuple:
        key = rng.randrange(1, 23), rng.spelling(rng.person()), choice(CHANNELS)
        return (
            *key,
            rng.time(),
            choice(BITS),
            choice([1, 1, 1, 0, 0, 2, -1, None]),
            *rng.choices(BITS, k=3),
        )

    def make_loan(loan_id: int) -> tuple:
        terms = (
            rng.amount(),
            rng.amount(),
            choice([None, 0, 12, 2**31 - 1]),
            rng.amount(),
        )
        executive = (
            choice(NAMES),
            choice([None] + [rng.spelling(choice(VALID_RUTS[:6]))] * 9),
            choice(OFFICES),
        )
        return (
            loan_id,
            rng.number(rng.person()),
            rng.time(),
            rng.time(),
            *terms,
            *executive,
            rng.time(),
        )

    def make_blacklist_entry() -> tuple:
        return (
            choice([None, rng.spelling(choice(VALID_RUTS))]),
            choice([None, 1, 2, 99]),
            choice(roster_ids),
            rng.email(),
        )

    def make_holdout_assignment() -> tuple:
        arm = choice(
            [
                "CONTROL",
                "control ",
                "TREATED",
                "Treated",
                "TREATED",
                " TREATED",
                "",
                None,
            ]
        )
        return choice(PERIODS), rng.number(rng.person()), choice(SEGMENTS), arm

    sources = ["DECEASED", "leave ", "EMPLOYER", "Blacklist", "NOT_PREAPPROVED", None]
    steps = [
        (segment, choice(sources))
        for segment in ("PRIVADOS", "privados ", "PENSIONADOS", "CESANTÍA") * 2
    ]
    steps += [("TYPO", "LEAVE"), ("TYPO", " LEAVE"), ("NOBODY", "DECEASED"), ("", None)]
    statuses = [
        "DESAFILIADA",
        "desafiliada ",
        "EN TRAMITE",
        "EN TRÁMITE",
        " DESAFILIADA",
        "RETENIDA",
    ]
    leaving_ruts = dict.fromkeys(
        rng.spelling(choice(employers[:8])).ljust(15) for _ in range(12)
    )
    members = [make_member() for _ in range(600)]
    activity = [make_activity() for _ in range(800)]
    return {
        "members": members + members[:40],
        "members_on_leave": [
            (Decimal(choice([*VALID_RUTS[:8], 0, -7])),) for _ in range(8)
        ],
        "members_deceased": [
            (rng.spelling(choice(VALID_RUTS)), choice(["5", "k", " ", ""]), rng.day())
            for _ in range(12)
        ],
        "employers_leaving": [
            (rut, choice([None, " ", "1"]), None, choice(statuses))
            for rut in leaving_ruts
        ],
        "blacklist": [make_blacklist_entry() for _ in range(14)] * 2,
        "cascade_filters": [
            (50 - i, f"Filtro {i}", *step, choice([-1, 2, 2, 2**40]))
            for i, step in enumerate(steps)
        ],
        "validation_rules": [
            (
                "V1",
                "Sin RUT",
                "SELECT * FROM members WHERE periodo = :period AND afiliado_rut IS NULL",
            ),
            ("V2", None, "SELECT * FROM labelled WHERE eligible AND rut IS NULL"),
            (None, "Tabla perdida", "SELECT * FROM missing_table"),
        ],
        "campaigns": [make_campaign(cmp_id) for cmp_id in range(1, 21)],
        "activity": activity + activity[:60],
        "contacts": list(
            {row[:3]: row for row in (make_contact() for _ in range(900))}.values()
        ),
        "loans": [make_loan(loan_id) for loan_id in rng.sample(range(-50, 500), 250)],
        "export_lines": _generate_export_lines(rng),
        "holdouts": [make_holdout_assignment() for _ in range(400)],
    }
