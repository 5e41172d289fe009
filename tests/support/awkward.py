"""Small landing tables in which nearly every row is an edge case.

All data is synthetic, including the names, the policy numbers and the deliberately corrupted files.
Values are sampled from very short lists, so ties, duplicates, cycles and hot keys are common.
"""

from decimal import Decimal
from pathlib import Path
from random import Random
from xml.sax.saxutils import escape

from tests.support.builders import (
    CorruptMember,
    archive,
    at,
    dbf,
    descriptor,
    fields_of,
    flat_xsd,
    leaf,
    parent,
    restricted_leaf,
    write_landing,
    xsd,
)

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
TEXTS = [
    "",
    " ",
    "7",
    "007",
    "NULL",
    'a "b"',
    "a,b",
    "x\\",
    "<&>",
    "Ёж № 5",
    "😀",
    "ｚ",
]
TEXTS += [" два  слова ", "a\nb", "a\r\n\tb", f"a{NBSP}b{NBSP}"]
NUMBERS = [
    "",
    " ",
    "0",
    "-0",
    "+5",
    "7",
    "007",
    "7.0",
    " 12.5",
    "-0.004",
    "100.005",
    "-2.5",
    "1e2",
    "15E-1",
    "9.999",
]
NUMBERS += [
    "1.",
    ".5",
    "12,50",
    "1 0",
    "***",
    "99999999.995",
    "3000000000",
    "1.0d",
    "NaN",
    "٣",
]
ISO_DATES = [
    "2024-02-29",
    "2024-03-01",
    " 2024-03-04",
    "2024-03-09\n",
    "2025-02-28",
    "2025-03-01",
    "1500-01-01",
]
ISO_DATES += ["9999-12-31", "", "2023-02-29", "2024-3-1", "01.03.2024", "0000-01-01"]
DOTTED_DATES = ["01.01.2024", "29.02.2024", "01.03.2024", "04.03.2024 ", "31.12.9999"]
DOTTED_DATES += ["", " ", "31.02.2024", "2024-01-01", "1.3.2024"]
CODES = ["A", "A", "A ", f"{WIDE_SPACE}A", "a", "B", "C", "D", "E", "F", "", " ", None]
UPDATES = ["1", "01", "001", "2", "9", "10", "0", "00"]
PERIODS = ["0124", "0124", "0224", "1223", "1324"]

TYPED_VALUES = {
    "ID_DOC": ("long", [*NUMBERS, "9223372036854775807", "9223372036854775808"]),
    "NUM": ("int", NUMBERS),
    "SUMMA": ("decimal", [*NUMBERS, "0e999", "1e-999", "1e17"]),
    "KOEF": ("double", [*NUMBERS, "1e999", "INF"]),
    "D_SIGN": ("date", ISO_DATES),
    "D_EDIT": (
        "dateTime",
        [
            "2024-03-31T02:30:00",
            "2024-01-01T10:00:00.5",
            "2024-01-01",
            "2024-01-01T24:00:00",
            "2024-01-01T10:00:00Z",
        ],
    ),
    "ACTUAL": ("boolean", ["true", "FALSE", "1", "0", "yes", ""]),
    "SEAL": ("base64Binary", ["QQ==", "QUJD", "QQ=", "Q Q=", "QUI=", "", "===="]),
    "YEAR_WORK": ("gYear", ["2024", "24"]),
}
# XML table -> (root element, record element, mapping of each child to its candidate values or nested children).
XML_TABLES = {
    "v002": (
        "packet",
        "zap",
        {
            "IDPR": ["1", "1", "01", "2", ""],
            "PR-NAME": TEXTS,
            "DATEBEG": DOTTED_DATES,
            "DATEEND": DOTTED_DATES,
        },
    ),
    "m002": (
        "book",
        "entry",
        {"ID": [*"123456789", ""], "PARENT": [*"1234567890", "", ""]},
    ),
    "x008": (
        "packet",
        "zap",
        {name: values for name, (_, values) in TYPED_VALUES.items()}
        | {"Signer": {"Rank": NUMBERS}},
    ),
    "f002": (
        "packet",
        "insCompany",
        {
            "smocod": NUMBERS,
            "jurAddress": {"INDEX_J": NUMBERS, "ADDR_J": TEXTS},
            "insAdvice": {
                "YEAR_WORK": NUMBERS,
                "DUVED": DOTTED_DATES,
                "KOL_ZL": NUMBERS,
            },
            "deep": {"deeper": {"note": TEXTS}},
            "nam_smop": TEXTS,
        },
    ),
    "x009": ("packet", "info", {"TITLE": TEXTS}),
    "z901": ("list", "item", {"code": NUMBERS, "part": {"name": TEXTS}}),
}
SCHEMAS = {
    "v002": flat_xsd("IDPR", "PR-NAME", "DATEBEG", "DATEEND"),
    "v005": flat_xsd("UNUSED"),
    "m002": xsd(
        parent(
            "book", parent("entries", parent("entry", "ID", "PARENT", repeated=True))
        )
    ),
    "x008": flat_xsd(
        parent("Signer", restricted_leaf("Rank", "int", ("minInclusive", 1))),
        *(leaf(name, xsd_type) for name, (xsd_type, _) in TYPED_VALUES.items()),
    ),
    "f002": xsd(
        parent(
            "packet",
            parent(
                "insCompany",
                "smocod",
                parent("deep", parent("deeper", "note")),
                parent("jurAddress", "INDEX_J", "ADDR_J"),
                parent("insAdvice", "YEAR_WORK", "DUVED", "KOL_ZL", repeated=True),
                "nam_smop",
                repeated=True,
            ),
        )
    ),
    "x009": xsd(parent("packet", parent("info", "TITLE"))),
}
DBF_LAYOUTS = {
    "tmu": [
        "CODE_LPU:C6 USL_OK:N1 CODE_USL:C9 TARIF:N10.2",
        "tarif:N12.3 code_lpu:C4 DAY:D8",
        "USL_OK:C2 CODE_USL:C9",
    ],
    "lpu": [
        "CODE_LPU:C6 ИМЯ:C20 OPEN:L1",
        "CODE_LPU:C6 code_lpu:N3 OT_PER_Y:C2",
        "WIDE:N45.5",
    ],
    "ksl": [
        "IDSL:N6 CODE:C3 USL_OK:N1 USLKOEF:C30 ZKOEF:N7.5 DATE_IN:D8",
        "kdd:C9 idsl:C6 NPR:N8.2 DATE_OUT:C10",
    ],
    "ctd": ["OKATOOLD:C3 OKATONEW:C3", "okatonew:C4 okatoold:C4", "OKATOOLD:C3"],
    "kdg": [
        "CODE:C2 USL_OK:N1 ACTUAL:L1 VALUE:F16.3",
        "code:C9000 NAME:C3 TEXT:M10 RANK:I4 BASIS:C1",
        "CODE:C2",
    ],
    "v002": ["IDPR:N3 PRNAME:C12"],
}
REGISTRY = {
    "u": descriptor(
        "OT_PER:C4 CODE_LPU:C1 USL_OK:N1 DATE_IN:D8 SUM_RUB:N10.2 KOL_USL:F8 ABSENT:N3 MKB2:L1"
    ),
    "p": descriptor("ENP:C3 BIRTHDAY:D8 FAM:M10"),
    "k": descriptor("VAL_KOEFF:N12.8"),
    "d": '{"columns": [',
}


def write_edge_case_landing(folder: Path, seed: int) -> str:
    generator = EdgeCaseGenerator(seed)
    xsd_files = [(f"xsd/{table}.xsd", text) for table, text in SCHEMAS.items()]
    return write_landing(
        folder,
        schema_files=xsd_files
        + [(f"registry/{table}.json", text) for table, text in REGISTRY.items()],
        packages=generator.deliveries(60, generator.package),
        xml_files=generator.deliveries(110, generator.xml_file),
        dbf_files=generator.deliveries(110, generator.dbf_file),
        manifest_store=[generator.manifest_row() for _ in range(150)],
        bundle_files=list(
            {row[:3]: row for _ in range(25) for row in generator.bundle()}.values()
        ),
        providers=[generator.provider() for _ in range(400)],
        tariffs=[generator.tariff() for _ in range(700)],
        diagnoses=[generator.diagnosis() for _ in range(9)],
        code_lists=[generator.code_list_entry() for _ in range(60)],
        claim_services=[
            generator.claim_line(line_id)
            for line_id in generator.sample(range(9000), 1500)
        ],
        claim_patients=[
            generator.patient(row_id) for row_id in generator.sample(range(9000), 150)
        ],
    )


class EdgeCaseGenerator(Random):
    """Random generator of edge-case rows and files."""

    def rarely(self, default, *alternatives):
        return self.choice(alternatives) if self.random() < 0.15 else default

    def sender(self):
        return self.choice([1, 1, 1, 2, 7_000_000_001])

    def moment(self):
        minutes = self.choice(
            [0, 0, 30, 60.001, 75, 1440, 1440.001, 2880, -0.0001, 64_800]
        )
        return at(minutes, self.choice([2024, 2024, 2024, 2025]))

    def deliveries(self, count, make_file):
        files = [make_file() for _ in range(count - count // 6)]
        files += self.choices(files, k=count // 6)
        return [
            (i, self.sender(), name, self.moment(), data)
            for i, (name, data) in zip(self.sample(range(999), count), files)
        ]

    def file_name(self, table, ext):
        name = f"{self.choice([table, table.upper()])}{self.choice(PERIODS)}.{self.rarely(ext, ext.upper())}"
        return self.rarely(
            name,
            f"{table}.{ext}",
            f"0124.{ext}",
            f"12.{ext}",
            f".{ext}",
            f" {name}",
            f"{name}\n",
            f"копия {name}",
        )

    def xml_file(self):
        table = self.choice(list(XML_TABLES))
        root_tag, record_tag, record_spec = XML_TABLES[table]
        prefix = self.choice(["", "", "n:"])
        apply_case = self.choice([str, str, str.upper, str.lower])

        def render_element(name, body):
            return f"<{prefix}{apply_case(name)}{self.rarely('', ' a="1"')}>{body}</{prefix}{apply_case(name)}>"

        def render_content(spec):
            if isinstance(spec, list):
                text = escape(value := self.choice(spec), {"\r": "&#13;"})
                return self.rarely(
                    text,
                    f"<![CDATA[{value}]]>",
                    f"{text}<!-- <{record_tag}> -->{text}",
                    f"{text}<b>x</b>tail",
                )
            parts = [
                render_element(name, render_content(child))
                for name, child in spec.items()
                for _ in range(self.rarely(1, 0, 2, 3))
            ]
            return "".join(parts) + self.rarely(
                "",
                "<extra><below/></extra>",
                render_element(record_tag, parts[0] if parts else ""),
            )

        body = "".join(
            render_element(record_tag, render_content(record_spec))
            for _ in range(self.choice([0, 1, 4, 12]))
        )
        name = prefix + apply_case(self.rarely(root_tag, root_tag, "other"))
        encoding = self.choice(["utf-8", "windows-1251", "utf-16"])
        prolog = f'<?xml version="1.0" encoding="{encoding}"?>{self.rarely("", "", "", "<!DOCTYPE packet>")}'
        document = (
            f'{prolog}<{name} xmlns:n="urn:made-up"><entries>{body}</entries></{name}>'
        )
        data = document.encode(encoding, "xmlcharrefreplace")
        return (
            self.file_name(table, "xml"),
            self.rarely(
                data, data[:-3], b"", data + b"<", data.replace(b"utf-8", b"klingon")
            ),
        )

    def cell(self, name, field_type):
        if name.upper() in ("CODE_LPU", "OKATOOLD", "OKATONEW"):
            return self.choice([*CODES, *"GHIJK"]) or ""
        if field_type == "D" or name.startswith("DATE"):
            return self.choice(
                ["", "20240229", "20230229", "00000000", "2024 3 1", "99991231"]
            )
        return self.choice(
            {"L": [*"TtYyFfNn? x"], "N": NUMBERS, "F": NUMBERS}.get(
                field_type, TEXTS + NUMBERS[:9]
            )
        )

    def dbf_file(self):
        table = self.choice(list(DBF_LAYOUTS))
        layout = self.choice(DBF_LAYOUTS[table]).replace("9000", "90")
        records = [
            [
                self.rarely(
                    value := self.cell(name, field_type),
                    value,
                    value,
                    b"a\x98",
                    b"1\0 \0",
                )
                for name, field_type, _, _ in fields_of(layout)
            ]
            for _ in range(self.choice([0, 2, 9, 14]))
        ]
        data = dbf(
            layout,
            records,
            self.choice([0, 0x26, 0x65, 0xC9]),
            deleted=self.sample(range(14), 3),
        )
        corrupted = [
            data[:-1],
            data[:-2],
            data[:40],
            data[:10],
            b"",
            data + b"more",
            data[:10] + b"\x02\x01" + data[12:],
        ]
        return self.file_name(table, "dbf"), self.rarely(data, *corrupted)

    def package(self):
        members = []
        for _ in range(self.choice([0, 1, 5, 9, 9])):
            name, data = self.choice([self.xml_file, self.dbf_file])()
            member = self.rarely("", "data/", "../", "выгрузка/v1.2/") + name, data
            members.append(
                self.rarely(
                    member,
                    (name, CorruptMember(data)),
                    ("old.xml/", b""),
                    ("LIST", data),
                    ("in.zip", archive([member])),
                )
            )
        name = f"NSI{self.choice(PERIODS)}{self.choice(UPDATES[:7])}.zip"
        data = archive(members + members[: self.rarely(0, 1)])
        return (
            self.rarely(
                name, name.swapcase(), "NSI0124.zip", "NSI01241234.zip", name + "\n"
            ),
            self.rarely(data, data[:-9], b""),
        )

    def manifest_row(self):
        period = self.rarely(self.choice(PERIODS), "124", "01241", "ab24")
        update = self.rarely(self.choice(UPDATES), "", "1 ", "x")
        table = self.choice(["tmu", "tmu", "v002", "Ёж", ""])
        count = self.choice([-1, 0, 2, 4, 4, 5, 9, 30])
        return (
            self.sender(),
            "NSI.zip",
            period,
            update,
            f"{table}0124.dbf",
            table,
            "dbf",
            self.choice("aaAb"),
            "2024-01-01 00:00:00",
            count,
        )

    def csv_file(self, fields):
        def format_line(cells):
            quoted = [
                (
                    '"' + c.replace('"', '""') + '"'
                    if set(c) & set('",\r\n') or self.random() < 0.2
                    else c
                )
                for c in cells
            ]
            return ",".join(quoted) + self.choice(["\n", "\r\n", "\n\r\n"])

        fields = self.rarely(fields, fields[1:], fields[::-1], fields + fields[:1])
        rows = [
            [
                (
                    self.choice(ISO_DATES)
                    if field_type == "D"
                    else self.rarely(self.cell(name, field_type), "True")
                )
                for name, field_type, _, _ in fields
            ]
            for _ in range(self.choice([0, 2, 4, 9]))
        ]
        header = [self.rarely(field[0], field[0].lower()) for field in fields]
        data = "".join(
            map(
                format_line,
                [header, *(self.rarely(row, row[:1], [*row, "more"]) for row in rows)],
            )
        ).encode()
        return self.rarely(
            data,
            b"\xef\xbb\xbf" + data,
            data.rstrip(),
            data + b'"cut \xd0',
            b"",
            b"\xef\xbb\xbf\n",
        )

    def bundle(self):
        name = f"NSI{self.choice(PERIODS)}{self.choice(UPDATES)}_CONVERTED"
        key = self.sender(), self.rarely(name, name, name.lower(), name + ".zip")
        for table in [
            "tmu",
            "kdg",
            *self.sample(["lpu", "ksl", "v002", "x009", "f002", "z901"], 3),
        ]:
            layout = self.choice(
                DBF_LAYOUTS.get(table, ["id:C9 Id:C9 a.b:C9 sender_id:C9", "id:C9"])
            )
            yield *key, self.rarely(
                f"csv/{table}.csv", f"old/csv/{table}.csv"
            ), self.csv_file(fields_of(layout))
            if table in DBF_LAYOUTS and self.random() < 0.85:
                text = descriptor(layout).replace(
                    ', "decimal": 0', self.choice(["", ', "decimal": 0'])
                )
                malformed = [
                    text[:-2],
                    text + "x",
                    "[]",
                    '{"columns": {}}',
                    text.replace("2,", '"2",'),
                ]
                yield *key, f"json/{table}.json", self.rarely(text, *malformed).encode()

    def stamp(self):
        year, month, update = self.choice(
            [
                ("23", "12", "9"),
                ("23", "12", "10"),
                ("24", "02", "01"),
                ("24", "02", "1"),
            ]
        )
        defaults = {
            "sender_id": self.sender(),
            "ot_per_y": year,
            "ot_per_m": month,
            "ot_per_n": update,
        }
        return defaults | self.rarely(
            {},
            {"ot_per_y": None},
            {"ot_per_m": "2"},
            {"ot_per_n": "1 "},
            {"ot_per_n": "1000"},
            {"ot_per_y": "21"},
        )

    def provider(self):
        name = list(
            self.choice(
                [
                    'Клиника "Выдумка" № 1',
                    "КЛИНИКА ВЫДУМКА 12",
                    "Made-up 😀 clinic",
                    "Short 12",
                ]
            )
        )
        for _ in range(self.randrange(3)):
            start = self.randrange(len(name))
            name[start : start + self.randrange(2)] = self.choice(["", "я", "1", " "])
        codes = {
            "code_lpu": self.choice([*CODES, *"GHIJKLMNOP"]),
            "code_ur": self.choice([*CODES, *"GHIJKLMNOPZ"]),
        }
        details = {
            "adres": self.rarely(self.choice(TEXTS), None),
            "level_s": self.choice([None, 1, 2]),
        }
        return (
            self.stamp()
            | codes
            | details
            | {"name_lpu": self.rarely("".join(name), None)}
        )

    def tariff(self):
        price = self.choice(
            [
                None,
                Decimal("7.00"),
                Decimal("7.00"),
                Decimal("7.00"),
                Decimal("12.50"),
                Decimal("-2.50"),
            ]
        )
        return self.stamp() | {
            "code_lpu": self.choice(CODES),
            "code_usl": self.choice(CODES),
            "tarif": price,
        }

    def diagnosis(self):
        limits = self.choice([None, 0, 1]), self.choice([None, 0, 30])
        return (
            self.choice(CODES),
            "made up",
            self.choice(["1", " 2", "", "3", None]),
            *limits,
            self.choice(CODES),
        )

    def code_list_entry(self):
        dates = [self.rarely(self.choice(DOTTED_DATES), None) for _ in range(2)]
        return (
            self.choice(["v002", "v006", "v008", "v009", "v012"]),
            self.choice(["1", " 1", "2", "01", "", None]),
            "made up",
            *dates,
        )

    def receipt(self):
        batch = {
            "batch_id": self.choice([1, 1, 1, 2, 3, 4]),
            "batch_name": self.choice(["R1", "R1 ", "R2"]),
        }
        return batch | {
            "sender_id": self.sender(),
            "received_at": self.moment(),
            "ot_per": self.rarely(
                self.choice(PERIODS), None, " 0124", "0120", "0299", "0125"
            ),
            "code_lpu": self.choice(CODES),
            "perscode": self.choice(CODES),
        }

    def claim_line(self, line_id):
        choices = dict.fromkeys(
            ["usl_ok", "profil", "vid_mp", "res_gosp", "ish_mov"],
            ["1", "1", "1 ", "2", "3", "4", "01", ""],
        )
        choices |= dict.fromkeys(["date_in", "date_out"], ISO_DATES) | dict.fromkeys(
            ["mkb1", "code_usl"], CODES
        )
        choices |= {
            "sum_rub": NUMBERS,
            "kol_usl": ["1", "1", "1.5", "0", "", "1000000"],
            "mkb2": ["T", "no", "?", "False"],
        }
        return (
            self.receipt()
            | {"line_id": line_id}
            | {name: self.rarely(self.choice(v), None) for name, v in choices.items()}
        )

    def patient(self, row_id):
        def generate_identifier(upper_bound):
            return self.rarely(
                self.choice(["{}", "{}", " {}-", "0{}"]).format(
                    self.randrange(upper_bound)
                ),
                None,
                "000",
                "none",
            )

        demographics = {
            "birthday": self.choice([*ISO_DATES, None]),
            "sex": self.choice(["1", "2 ", "0", None]),
        }
        return (
            self.receipt()
            | demographics
            | {
                "row_id": row_id,
                "enp": generate_identifier(self.choice([2, 60])),
                "snils": generate_identifier(90),
            }
        )
