"""Schemas for the input tables, service records and gold layer."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DATE = DateType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_DEBITS = ArrayType(_struct(receita=_TEXT, centavos=_LONG))

# A single observation of a claim, with the service's original field names.
SERVICE_RECORD = _struct(
    numeroPerdcomp=_TEXT,
    tipoDocumento=_TEXT,
    tipoCredito=_TEXT,
    situacao=_TEXT,
    descricaoSituacao=_TEXT,
    contribuinte=_struct(ni=_TEXT, nome=_TEXT),
    dataTransmissao=_TEXT,
    numeroRetificado=_TEXT,
    credito=_struct(valorCentavos=_LONG, detentor=_struct(ni=_TEXT)),
    debitos=_DEBITS,
)

ID_FILES = _struct(file_name=_TEXT, content=_TEXT)

CRAWL_RUNS = _struct(
    run_id=_LONG,
    file_name=_TEXT,
    run_type=_TEXT,
    batch_date=_DATE,
    attempt=_INT,
    data_inicial=_DATE,
    data_final=_DATE,
    versao_app=_TEXT,
    started_at=_TIMESTAMP_NTZ,
)

RESPONSES = _struct(
    response_id=_LONG,
    run_id=_LONG,
    tax_id=_TEXT,
    status=_INT,
    body=_TEXT,
    fetched_at=_TIMESTAMP_NTZ,
    landed_at=_TIMESTAMP_NTZ,
    elapsed_ms=_INT,
)

RECORDED_REPLIES = _struct(
    reply_id=_LONG,
    tax_id=_TEXT,
    data_inicial=_DATE,
    data_final=_DATE,
    status=_INT,
    body=_TEXT,
    elapsed_ms=_INT,
)

BRONZE_CLAIMS = _struct(
    record_id=_LONG,
    batch_date=_DATE,
    numero_perdcomp=_TEXT,
    tipo_documento=_TEXT,
    tipo_credito=_TEXT,
    situacao=_TEXT,
    descricao_situacao=_TEXT,
    contribuinte_ni=_TEXT,
    contribuinte_nome=_TEXT,
    data_transmissao=_TEXT,
    numero_retificado=_TEXT,
    credito_valor_centavos=_LONG,
    credito_detentor_ni=_TEXT,
    debitos=_DEBITS,
)

GOLD = _struct(
    numero_perdcomp=_TEXT,
    tipo_documento=_TEXT,
    tipo_credito=_TEXT,
    situacao=_TEXT,
    descricao_situacao=_TEXT,
    cnpj=_LONG,
    razao_social=_TEXT,
    data_transmissao=_DATE,
    data_processamento=_DATE,
)

STATUS_CODES = _struct(situacao=_TEXT, phase=_TEXT)

# Composite key that identifies a service request.
REQUEST_COLUMNS = ("tax_id", "data_inicial", "data_final")

GOLD_COLUMNS = tuple(GOLD.names)

# All gold columns except the claim number and the load date.
CLAIM_ATTRIBUTES = GOLD_COLUMNS[1:-1]
