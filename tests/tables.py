"""Input table builders for tests. All IDs, names and malformed strings are synthetic."""

import json
import random
import uuid
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from refundery.sources.tables import SCHEMAS

START = datetime(2025, 3, 9, 1, 30)

STATUS_CODES = [
    {"situacao": "Em análise", "phase": "open"},
    {"situacao": "Recebido", "phase": "open"},
    {"situacao": "Deferido", "phase": "granted"},
    {"situacao": "Indeferido", "phase": "denied"},
    {"situacao": "Cancelado", "phase": "withdrawn"},
]

_OUTAGE_MINUTES = (10, 30, 90, 160)
_TAX_IDS = [
    "11222333000181",
    "11222333000262",
    "00000000000191",
    "04252011000110",
    "04252011000111",
    "00000000000000",
    "77777777777777",
    "000000000000191",
    "1122233300018104252011000110",
]
_ID_LINES = [
    *_TAX_IDS,
    "191",
    " 4252011000110\r",
    "11.222.333/0001-81",
    '"11222333000262",',
    "\N{BOM}191",
    "\N{BOM}",
    "\N{NO-BREAK SPACE}55\N{EM SPACE}",
    "",
    "\t",
    "\N{IDEOGRAPHIC SPACE}",
    "cnpj",
    "\N{ARABIC-INDIC DIGIT ONE}",
]
_TAXPAYERS = [
    *_TAX_IDS,
    None,
    "",
    " 191 ",
    "\t191\n",
    "+191",
    "-191",
    "1.0",
    "1e3",
    "11.222.333/0001-81",
    "***",
    "\x01191",
    "9223372036854775807",
    "9223372036854775808",
    "\N{NO-BREAK SPACE}191",
]
_DATES = [
    None,
    "",
    "2025",
    "2025-3",
    "2025-3-7",
    " 2025-03-07 ",
    "2025-03-05T10:11:12",
    "2025-03-08 23:59:59-03:00",
    "2025-03-09T",
    "2025-03-03\t",
    "2025-02-07",
    "2025-02-05",
    "2025-02-30",
    "2024-02-29",
    "2025-13-01",
    "2025-03T1",
    "07/03/2025",
    "20250307",
    "12025-03-07",
    "+2025-03-07",
    "2025-03-07x",
    "2099-01-01",
    "1900-01-01",
    "2010-01-01",
]
_INVALID_CLAIM_NUMBERS = [None, "", " ", "   ", "\t", "null", "NULL", " null", "N/D"]
_STATUSES = [
    *(code["situacao"] for code in STATUS_CODES),
    None,
    "",
    "DEFERIDO",
    "Deferido ",
    "Sobrestado",
]
_CREDIT_TYPES = [
    None,
    "",
    "Pagamento a maior",
    "Pagamento a maior",
    "Crédito industrial",
]
_DOCUMENT_TYPES = [
    None,
    "Pedido de Cancelamento",
    "PEDIDO DE CANCELAMENTO",
    "Declaração de Compensação",
]
_TEXTS = [
    None,
    "",
    "  ",
    "AÇÚCAR UNIÃO COMÉRCIO LTDA",
    "Acucar Uniao Comercio Ltda.",
    "ACUCAR UNIAO COMERCIOS LTDA  ",
    "AC\N{COMBINING CEDILLA}UCAR UNIAO COMERCIO LTD",
    'a,"b"\\',
    "two\nlines",
    "two\r\nlines\r",
    "#1",
    "\\N",
    "null",
    "\N{GRINNING FACE}" * 21,
    "\N{FULLWIDTH TILDE}",
    "ab",
    "abc",
]
_BODIES = [
    None,
    "",
    "[]",
    " [ ] ",
    "{}",
    "{ }",
    "null",
    "false",
    "true",
    "0",
    "-0.0",
    "7",
    '""',
    '"none"',
    "<html>",
    "[",
    "[] []",
    "[null]",
    "[[]]",
    '{"mensagem": "none"}',
    "[{'situacao': 1}]",
    '{"numeroPerdcomp":"1"},{"a":2}',
]


def write_tables(base_dir: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each input table, empty if no rows are given for it. Omitted columns are null."""
    for name, schema in SCHEMAS.items():
        table_dir = base_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(base_dir)


def response(
    response_id: int, body: object = (), seconds: float = 0, **columns
) -> dict:
    """Build a successful response row for run 1, fetched `seconds` after `START`. String bodies are used as is."""
    fetched_at = START + timedelta(seconds=seconds)
    return {
        "response_id": response_id,
        "run_id": 1,
        "tax_id": "00000000000191",
        "status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        "fetched_at": fetched_at,
        "landed_at": fetched_at,
        "elapsed_ms": 100,
        **columns,
    }


def make_crawl_run(run_id: int, batch_date: date, **columns) -> dict:
    """Build a crawl run row for the first attempt of a scheduled batch."""
    return {
        "run_id": run_id,
        "file_name": "a.txt",
        "run_type": "scheduled",
        "batch_date": batch_date,
        "attempt": 1,
        "data_inicial": batch_date - timedelta(days=2),
        "data_final": batch_date,
        "started_at": START,
        **columns,
    }


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables from a small pool of edge-case values to force key collisions and sort ties."""
    rng = random.Random(seed)
    id_lists = [rng.choices(_ID_LINES, k=size) for size in (0, 1, 2, 3, 8, 12, 20, 40)]
    return {
        "id_files": [
            {"file_name": f"Ids_{n}.txt", "content": "\n".join(lines)}
            for n, lines in enumerate(id_lists)
        ],
        "crawl_runs": [_random_run(rng, run_id) for run_id in range(1, 50)],
        "responses": _with_duplicates(
            rng, [_random_response(rng, response_id) for response_id in range(900)]
        ),
        "bronze_claims": [
            _random_bronze_record(rng, record_id) for record_id in range(700)
        ],
        "served_claims": _with_duplicates(
            rng, [_random_served_row(rng) for _ in range(700)]
        ),
        "status_codes": STATUS_CODES,
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_claim_number(rng: random.Random, claims: int = 250) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(_INVALID_CLAIM_NUMBERS)
    return rng.choice(["{}", "{}", "n. {}", " {}-", "0{}"]).format(
        rng.randrange(claims)
    )


def _random_run(rng: random.Random, run_id: int) -> dict:
    batch_date = date(2025, 3, rng.choice([1, 3, 7, 8, 9, 9, 29, 31]))
    is_full_run = rng.random() < 0.25
    return make_crawl_run(
        run_id,
        batch_date,
        file_name=f"Ids_{rng.randrange(9)}.txt",
        run_type="full" if is_full_run else "scheduled",
        data_inicial=batch_date
        - timedelta(days=rng.choice([5, 20] if is_full_run else [2, 2, 2, 4, -1])),
        data_final=rng.choice(
            [None, batch_date, batch_date, batch_date + timedelta(days=1)]
        ),
        versao_app=rng.choice([None, "7.9.0", "7.10.0"]),
        started_at=START + timedelta(minutes=rng.choice([-15, 0, 5, 30, 60])),
    )


def _random_response(rng: random.Random, response_id: int) -> dict:
    records = [_random_record(rng) for _ in range(rng.randint(1, 4))]
    mixed_items = [None, 3, "text", [records[0]], json.dumps(records[0]), *records]
    body = rng.choice(
        [
            records,
            records,
            records[0],
            rng.sample(mixed_items, len(mixed_items)),
            None,
            None,
        ]
    )
    minute = rng.choice([0, 10, 25, 30, 90, 160, 1500, 1510])
    statuses = [200, 200, 200, 200, 200, 204, 399, 400, 412] + [500, 503, None] * (
        6 if minute in _OUTAGE_MINUTES else 1
    )
    row = response(
        response_id,
        (
            rng.choice(_BODIES)
            if body is None
            else json.dumps(body, indent=rng.choice([None, 1]))
        ),
        seconds=60 * minute + 15 * rng.randrange(10),
        run_id=rng.choice([1, rng.randrange(1, 53), rng.randrange(1, 53)]),
        tax_id=rng.choice(_TAX_IDS),
        status=rng.choice(statuses),
        elapsed_ms=rng.choice([None, -5, 0, 1, 15_000, 20_000, 30_000, 7_300_000]),
    )
    return {
        **row,
        "landed_at": row["fetched_at"]
        + timedelta(seconds=rng.choice([0, 0, 0.000001, 3600, 3600.5])),
    }


def _random_record(rng: random.Random) -> dict:
    fields = {
        "numeroPerdcomp": _random_claim_number(rng, claims=400),
        "tipoDocumento": rng.choice(_DOCUMENT_TYPES),
        "tipoCredito": rng.choice(_CREDIT_TYPES),
        "situacao": rng.choice(_STATUSES),
        "descricaoSituacao": rng.choice([*_TEXTS, True, [1, "a"]]),
        "contribuinte": rng.choice(
            [None, "none", *[{"ni": rng.choice([*_TAXPAYERS, 191]), "nome": "A"}] * 6]
        ),
        "dataTransmissao": rng.choice(_DATES),
        "credito": {
            "valorCentavos": rng.choice([None, 5, -5, "5", 1.5]),
            "detentor": {"ni": "191"},
        },
        "debitos": rng.choice(
            [None, [], [None, {"receita": "1"}], [{"receita": 2, "centavos": 3}]]
        ),
        "leiaute.versao": "2",
        "anexoPDF": {"a": {"b": {"c": {"d": {"Fundo": 1}}}}, "vazio": {}},
    }
    return dict(rng.sample(list(fields.items()), rng.choice([0, 8, 10, 11, 11, 11])))


def _random_bronze_record(rng: random.Random, record_id: int) -> dict:
    debits = [
        None,
        {},
        {"receita": "1", "centavos": 5},
        {"receita": "1", "centavos": -9},
        {"receita": "2"},
    ]
    return {
        "record_id": record_id,
        "batch_date": date(2025, 3, rng.choice([1, 3, 7, 9])),
        "numero_perdcomp": _random_claim_number(rng),
        "tipo_documento": rng.choice(_DOCUMENT_TYPES),
        "tipo_credito": rng.choice(_CREDIT_TYPES),
        "situacao": rng.choice(_STATUSES),
        "descricao_situacao": rng.choice([None, rng.choice(_TEXTS)]),
        "contribuinte_ni": rng.choice(
            ["191", "191", f"{rng.randrange(90)}000100", rng.choice(_TAXPAYERS)]
        ),
        "contribuinte_nome": rng.choice([None, rng.choice(_TEXTS)]),
        "data_transmissao": rng.choice(_DATES),
        "numero_retificado": rng.choice([None, _random_claim_number(rng)]),
        "credito_valor_centavos": rng.choice([None, -1, 0, 100, 100, 100, 100, 250]),
        "credito_detentor_ni": rng.choice(
            ["", "*", f"{rng.randrange(120)}.0002-00", *[None] * 5]
        ),
        "debitos": rng.choice([None, rng.choices(debits, k=rng.randrange(4))]),
    }


def _random_served_row(rng: random.Random) -> dict:
    first_load = date(2024, 9, 30)
    return {
        "numero_perdcomp": rng.choice(["", "x", "1-2", *map(str, range(200))]),
        "tipo_documento": rng.choice(_DOCUMENT_TYPES),
        "tipo_credito": rng.choice(_CREDIT_TYPES),
        "situacao": rng.choice(_STATUSES),
        "descricao_situacao": rng.choice([None, rng.choice(_TEXTS)]),
        "cnpj": rng.choice([None, 0, -191, 191, 191, 55, 8, 11222333000181, 2**63 - 1]),
        "razao_social": rng.choice([None, rng.choice(_TEXTS)]),
        "data_transmissao": rng.choice(
            [None, first_load + timedelta(days=rng.choice([-1, 0, 1, 2, 31, 70, 900]))]
        ),
        "data_processamento": first_load
        + timedelta(days=rng.choice([0, 1, 31, 32, 128, 129, 152, 158, 159])),
    }
