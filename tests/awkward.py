"""Edge-case landing tables. All data, including the corrupted text, is synthetic."""

import random
import zipfile
from datetime import date
from decimal import Decimal
from pathlib import Path

from tests.build import archive, at, make_export_lines, write_table

COLUMN_NAMES = "Model,AttrGroup,PartNumber,Qty,Label,UnitPrice,Active,ValidFrom,ReplacedBy,Weight,UpdatedAt,RuleString"
COLUMN_TYPES = "String,String,String,Integer,String,Decimal,Boolean,Date,String,Float,Timestamp,String"

TEXTS = ["a", "A", " a", "a ", "", " ", "None", "No\\ne", "none", "\\", "x\\y", '"q"']
TEXTS += ["größe", "🔧", "\ufffd", "\t"]
KEYS = ["m1", "m1", "m1", "M1", "m2", "m\\2", "", "None", "é"]

# Valid and near-miss invalid string values for each column type.
VALID_VALUES = {
    "int": ["1", "1", "2", " 7 ", "+007", "-2147483648", "2147483647", "1\\2", "None"],
    "fraction": ["1", "-0.50", "+3.25 ", "0", "123456789012.123456789", "None"],
    "boolean": ["true", "FALSE", " True ", "None"],
    "date": ["2024-02-29", " 1999-12-31", "0001-01-01", "9999-12-31", "None"],
    "timestamp": [
        "2024-03-10 02:30:00",
        "2018-11-04 00:30:00",
        "2024-02-29 23:59:59 ",
        "None",
    ],
}
INVALID_VALUES = {
    "int": [
        "",
        "2147483648",
        "1.0",
        "1e3",
        "٣",
        "1\t",
        " None",
        "0x1",
        "--1",
        "1\u0085",
    ],
    "fraction": ["", "1.", ".5", "1e3", "NaN", "Infinity", "1" + "0" * 400, "1d"],
    "boolean": ["", "t", "1", "yes", "truefalse"],
    "date": [
        "",
        "2023-02-29",
        "2024-1-2",
        "2024-01-02 00:00:00",
        "0000-01-01",
        "2024-13-01",
    ],
    "timestamp": [
        "",
        "2024-01-02",
        "2024-01-02T03:04:05",
        "2024-01-02 24:00:00",
        "2024-01-02 03:04:60",
    ],
}
KIND_BY_TYPE = {
    **dict.fromkeys(("integer", "int", "bigint"), "int"),
    **dict.fromkeys(("decimal", "numeric", "float", "double"), "fraction"),
}


def _make_header(width: int) -> tuple[str, str]:
    return ",".join(COLUMN_NAMES.split(",")[:width]), ",".join(
        COLUMN_TYPES.split(",")[:width]
    )


HEADERS = [
    *map(_make_header, (1, 3, 4, 4, 5, 6, 8, 9, 11, 12, 12)),
    (" MODEL , attrgroup,PARTNUMBER , QTY", "varchar, TEXT ,string,Int"),
    ("Model,PartNumber,AttrGroup,Label,Qty", "String,String,String,String,Bigint"),
    ("Model,AttrGroup,PartNumber,Qty", "String,String,String,String"),
    (
        'Qty,Model,PartNumber,Unit Price,a"b.c`d,back\\slash,line,reason',
        "Int,Text,Text,Numeric,Double,Text,Date,Text",
    ),
    (COLUMN_NAMES.replace("RuleString", "Comment"), COLUMN_TYPES),
    ("Model,Qty,QTY", "String,Int,Int"),
    ("Model,,Qty", "String,Int,Int"),
    ("Model,Qty", "String"),
    ("Model,Qty", "String,Money"),
    ("", ""),
]


def _make_export_file(
    rng: random.Random, header: tuple[str, str], invalid_rate: float
) -> list[str]:
    def make_value(name: str, declared_type: str) -> str:
        kind = KIND_BY_TYPE.get(declared_type, declared_type)
        if kind not in VALID_VALUES:
            return rng.choice(
                KEYS if name in ("model", "attrgroup", "partnumber") else TEXTS
            )
        return rng.choice(
            INVALID_VALUES[kind] if rng.random() < invalid_rate else VALID_VALUES[kind]
        )

    columns = list(
        zip(*([field.strip().lower() for field in line.split(",")] for line in header))
    )
    body = [
        ",".join(make_value(*column) for column in columns)
        for _ in range(rng.choice([0, 1, 6, 25]))
    ]
    if body and invalid_rate:
        body += [body[0], "", body[0] + ",", '"a,b"', header[0]]
    return make_export_lines(*header, *body)


def _make_exports(rng: random.Random) -> tuple[list, list]:
    file_names = [
        "parts.csv",
        "parts.csv",
        "Parts.csv",
        "a.csv.csv",
        "größe 100%.txt",
        "_x.csv",
        ".csv",
        "[a]*.csv",
    ]
    files, lines = [], []
    for file_id in range(1, 91):
        run_id = rng.randint(1, 14)
        path = f"run_{run_id}/{rng.choice(['', '../', 'sub//'])}{file_id}/{rng.choice(file_names)}"
        files.append((file_id, run_id, path, at(rng.choice([0, 0, 30, 1440, 2880]))))
        file_lines = _make_export_file(
            rng, HEADERS[file_id % len(HEADERS)], rng.choice([0, 0, 0.08])
        )
        line_numbers = [
            1,
            2,
            3,
            4,
            5,
            *sorted(rng.sample(range(6, 10**12), len(file_lines) - 5)),
        ]
        lines += [
            (file_id, line_no, text) for line_no, text in zip(line_numbers, file_lines)
        ]
    files += [
        (file_id, 15, f"run_15/{file_id}/parts.csv", at(file_id))
        for file_id in (91, 92, 93, 94)
    ]
    valid_lines = list(enumerate(make_export_lines(*_make_header(4), "m1,g,p,1"), 1))
    lines += [(92, *line) for line in valid_lines[:3]]
    lines += [(93, *line) for line in valid_lines if line[0] != 4]
    lines += [(94, 1, "\ufeffbegin"), *((94, *line) for line in valid_lines[1:])]
    lines += [
        (999, *line)
        for line in enumerate(
            make_export_lines(
                COLUMN_NAMES + ",More", COLUMN_TYPES + ",Int", "unlisted"
            ),
            1,
        )
    ]
    rng.shuffle(lines)
    return files, lines


def _make_archives(rng: random.Random) -> list:
    def make_member(header: tuple[str, str], line_ending: str = "\n") -> str:
        return line_ending.join(_make_export_file(rng, header, 0.05)) + rng.choice(
            ["", line_ending]
        )

    uncompressed_zip = archive(
        ("a.csv", make_member(_make_header(4))),
        ("b.csv", "some text"),
        compression=zipfile.ZIP_STORED,
    )
    edge_case_names = (
        "../up.csv",
        "/abs.csv",
        "a\\b.csv",
        "a/../b",
        "..a/größe 1%.csv",
        "_hidden",
    )
    contents = [
        b"",
        b"<html>gateway timeout</html>",
        archive(),
        archive(("folder/", "")),
        uncompressed_zip[:-10],
        uncompressed_zip.replace(b"some text", b"same text"),
        archive(("twice.csv", "1"), ("twice.csv", "2")),
        archive(
            ("readme.txt", "read me\n\n"),
            ("empty.csv", ""),
            ("blank.csv", "\n"),
            ("long.txt", "1\n" * 9),
        ),
        archive(
            ("z.csv", make_member(_make_header(12))),
            ("b.csv", make_member(_make_header(8), "\r\n")),
            ("a.csv", make_member(("x", "?"))),
        ),
        archive(
            *((name, make_member(_make_header(5), "\r")) for name in edge_case_names)
        ),
    ]
    contents += [
        archive(*((f"t{n}.csv", make_member(rng.choice(HEADERS))) for n in range(3)))
        for _ in range(8)
    ]
    contents.append(contents[-1])
    return [
        (n, f"link/{n % 7}", at(n % 2), content)
        for n, content in enumerate(contents, 1)
    ]


def _make_api_responses(rng: random.Random) -> list:
    invalid_bodies = [
        None,
        "",
        "<html>",
        "null",
        "[]",
        '{"items": [',
        "{}",
        "{'taskId': '1'}",
    ]
    bodies_by_kind = {
        "catalog": [
            '{"items": [{"table_name": "parts"}, {"table_name": null}, {}, null, {"table_name": "parts"}]}',
            ' {"items": [{"table_name": "gr\\u00f6\\u00dfe"}, {"table_name": 12}, {"table_name": ""}]}\n',
            '{"x": {"items": 1}, "items": [{"table_name": "Parts", "y": [1]}, {"TABLE_NAME": "b"}]}',
            '{"items": []}',
            '{"Items": [{"table_name": "a"}]}',
            '{"items": [{"table_name": "a"}]} trailing',
            '[{"items": [{"table_name": "a"}]}]',
        ],
        "task": [
            '{"taskId": "7"}',
            '{"taskId": 123456789012, "detail": {"Error": 1}, "error": 2}',
            '{"taskId": ""}',
            '{"taskId": "8", "Error": null}',
            '{"taskid": "9"}',
            '{"taskId": null}',
            '{"taskId": "7"}, {"taskId": "8"}',
            '{"taskId": "7"}]',
        ],
        "links": [
            *(
                f'{{"items": [{{"links": [{{"href": "link/{n}"}}, {{"href": "other"}}]}}]}}'
                for n in range(1, 9)
            ),
            '{"items": [{"links": [{"href": ""}]}]}',
            '{"items": [{"links": []}, {"links": [{"href": "second"}]}]}',
            '{"items": [{"links": [{}, {"href": "second"}]}]}',
            '{"items": [null]}',
        ],
    }
    rows = []
    for run_id in range(1, 60):
        is_clean_run = run_id <= 10 or run_id == 15
        for kind, bodies in bodies_by_kind.items():
            for _ in range(1 if is_clean_run else rng.choice([0, 1, 1, 2, 3])):
                body = rng.choice(
                    bodies[:3] if is_clean_run else bodies * 3 + invalid_bodies
                )
                status = (
                    200
                    if is_clean_run
                    else rng.choice([200, 200, 200, 399, 199, 400, None])
                )
                task_status = (
                    "done"
                    if is_clean_run
                    else rng.choice(["done", "done", " ", "", None])
                )
                timestamp = at(rng.choice([0, 0, 59.99999, 60, -1, 13110.5]))
                rows.append(
                    (len(rows) + 1, run_id, kind, status, task_status, timestamp, body)
                )
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return rows


def _make_journal(rng: random.Random) -> list:
    minute_offsets = [0, 0, 0.5, 10, 10.000001, 10.5, 20, 30, 1440, 2880, 2890.25, -5]
    outcomes = ["started", "started", "committed", "committed", "failed"]
    file_ids = [*range(1, 100), *[1] * 30]
    rows = [
        (n, rng.choice(file_ids), rng.choice(outcomes), at(rng.choice(minute_offsets)))
        for n in range(1, 300)
    ]
    rows += [
        (300 + n, file_id, "committed", at(5000.5))
        for n, file_id in enumerate((91, 92, 93, 94))
    ]
    return rows + rng.sample(rows, 30)


def _make_bucket(rng: random.Random) -> tuple[list, list]:
    contents = [
        "",
        "a\n",
        "é\n",
        "\n \r\n  ",
        "only,header",
        "\r\n  \n a ,B,,b,B, \r1,2,3,4,5,6,7\r\n\n1\n,,,,,\n a ,B,,b,B, \n",
        'q,"x,y",""\n"a,b","say \\"hi\\"",c\\d\n"",x,"a\\\\b"\n"  ",,\n',
        "i,l,big,d,b,dt,ts,z,e,a.b\n"
        "1,3000000000,123456789012345678901,1.5,true,2024-01-02,2024-01-02 03:04:05,007,,x\n"
        " -2 ,1,-1,2,FALSE,,2024-01-03,+0,,None\n",
        f"edge,over,huge,vast,day,space\n2147483647,2147483648,{'9' * 39},{'9' * 400},2023-02-29,1\n"
        "-2147483648,-9223372036854775808,1,1,2024-01-01, \n",
        "a;b\n1;2\n\t\n",
        "b,a\n1,2\n1,2\n1,2\n4,5\n",
        "a,b\n1,true\ntrue,2024-01-01\n",
    ]
    prefixes = [
        "",
        "in/",
        "in/",
        "In/",
        "in/sub/",
        "v1.2/",
        "größe 100%/",
        "/",
        "in//",
        "../",
    ]
    name_templates = ["{}.csv", "{}.csv", "{}.TXT", "same.{}.csv", "_{}.csv", ".{}.Csv"]
    name_templates += ["{}.json", "{}csv", "{}.csv ", "[{}]*.csv"]
    objects = [
        (
            rng.choice(prefixes) + rng.choice(name_templates).format(n),
            at(rng.randint(0, 3)),
            contents[n % len(contents)],
        )
        for n in range(96)
    ]
    keys = (
        [key for key, _, _ in objects]
        + ["absent.csv", objects[5][0].upper(), ""]
        + [objects[7][0]] * 20
    )
    columns = [None, None, None, "", "A", "b", " a ", "a.b", "X,Y", "nope", "e"]
    filetypes = [None, "parquet", "parquet", "Parquet", "csv", ""]
    requests = [
        (
            n,
            rng.choice(keys),
            rng.choice(columns),
            rng.choice(filetypes),
            at(rng.randint(0, 2)),
        )
        for n in range(1, 260)
    ]
    return objects, requests


def _make_feed() -> list:
    header = "order_id,ordered_at,ship_date,model,partnumber,qty,unit_price,express,depot,serial,ship.note,spare"
    row_prefix = "3000000001,2024-03-10 02:30:00,2024-03-03,m1"
    notes = [
        '"a, b"',
        '"say \\"hi\\""',
        "back\\slash",
        '"x\\y, z"',
        '""',
        "  ",
        " pad ",
    ]
    notes += ["None", "#1", "größe 🔧", "end\\"]
    lines = [
        "",
        "  ",
        header,
        *(
            f"{row_prefix},p{n % 5},00{n},1.50,TRUE,7,,{note},"
            for n, note in enumerate(notes)
        ),
    ]
    lines += [
        "",
        row_prefix,
        ",",
        f"{row_prefix}, p1,-4,12345678901.25,false,7,400000000000320209457,n,,extra,more",
        lines[3],
    ]
    rows = [(3 * n + 1, line) for n, line in enumerate(lines)]
    return rows[::-1]


def _make_attributes(rng: random.Random) -> tuple[list, list]:
    keys = ["m1", "m1", "M1", "m2", "", " ", None, "é", "\ufffd", "🔧"]
    part_numbers = [*keys, *(f"p{n}" for n in range(12))]
    rows = [
        (
            rng.choice([*keys, f"alone{n}"]),
            rng.choice(keys),
            rng.choice(part_numbers),
            rng.choice([None, 1, 2147483647]),
            rng.choice([None, *TEXTS]),
            rng.choice([None, Decimal("1.5"), Decimal("-0.000000000000000001")]),
            rng.choice([None, True, False]),
            rng.choice([None, date(2024, 2, 29)]),
            rng.choice([None, "", "end", *part_numbers]),
            rng.choice([None, 0.0, -0.0, float("nan"), 1.5]),
            rng.choice([None, at(0), at(1)]),
            rng.choice([None, ""]),
        )
        for n in range(400)
    ]
    rows += [
        (f"c{n + offset}", "g", f"link{n}", *[None] * 5, f"link{n + 1}", *[None] * 3)
        for n in range(40)
        for offset in (0, 1)
    ]
    rows += [*rows[:40], (None,) * 12, ("partless", *[None] * 11)]
    lookups = [
        (n, *(rng.choice([None, None, "absent", *keys]) for _ in range(3)), at())
        for n in range(200)
    ]
    return rows, lookups


def _make_quotes(rng: random.Random) -> list:
    def make_random_array(elements: list) -> list | None:
        length = rng.choice([None, 0, 1, 2, 5, 9])
        return None if length is None else [rng.choice(elements) for _ in range(length)]

    tags = ["a", "A", "", " ", None, "ß", "SS", "ss", "ﬁ", "é", "\ufffd", "🔧"]
    names = ("b", "a", "A", "", None)
    settings = ("x", "y", None)
    choices = [
        {"name": name, "setting": setting} for name in names for setting in settings
    ]
    indices = [None, 0, 1, 2, 5, 9, -1, -2, -5, -10]
    json_payloads = [
        None,
        "[]",
        "[1, -0, 1.0, 1e2, 2E-1, 100000000000000000000, 1e999, "
        '"42", "", "s", "true", "[1]", "a\\"b\\\\", "\\u00e9\\n"]',
        ' [true, false, null, [1, "x"], {"a": 1, "a": [2]}, [], {}] ',
        "[1, 2",
        "[1] [2]",
        "[1],",
        "[NaN]",
        "['a']",
        "[01]",
        '{"a": 1}',
        '"[1]"',
    ]
    rows = [
        (
            n,
            rng.choice([None, "", "the rocket\ncame bAck", "straße ﬁn é 🔧", "ǆ ŉ"]),
            rng.choice([None, 0, -3, 2147483647, -2147483648]),
            rng.choice([None, 1.09, float("nan")]),
            make_random_array([1.09, -0.5, 0.0, None, float("nan"), float("inf")]),
            make_random_array(tags),
            make_random_array(tags),
            make_random_array([None, [], [1, None, 1], [-2147483648, 46341], [2, 1]]),
            make_random_array([None, *choices]),
            json_payloads[n % len(json_payloads)],
            rng.choice([*indices, 32767, -32768]),
            rng.choice(indices),
            rng.choice(indices),
            rng.choice(tags),
        )
        for n in range(300)
    ]
    return [
        *rows,
        (300, *rows[0][1:11], 32765, 32767, None),
        (301, *rows[0][1:11], 32767, -32768, None),
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    tables = {
        "export_archives": _make_archives(rng),
        "api_responses": _make_api_responses(rng),
        "load_log": _make_journal(rng),
    }
    tables["export_files"], tables["export_lines"] = _make_exports(rng)
    tables["bucket_objects"], tables["convert_requests"] = _make_bucket(rng)
    tables["attr_stage"], tables["attr_lookups"] = _make_attributes(rng)
    tables["feed_lines"], tables["quote_lists"] = _make_feed(), _make_quotes(rng)
    nightly_files = (
        (file_id, path, at(rng.randrange(12) * 1440))
        for file_id, _, path, _ in tables["export_files"]
    )
    tables["nightly_files"], tables["nightly_lines"] = (
        list(nightly_files),
        tables["export_lines"],
    )
    for name, rows in tables.items():
        write_table(output_dir, name, rows)
