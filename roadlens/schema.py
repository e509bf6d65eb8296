"""Column lists and the twelve-table accident model.

The table and column names are those of the relational model that the
dashboard's SQL is written against, so that SQL keeps working unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

# The 33 text columns of a landed export line, in landing order.
EXPORT_COLUMNS = [
    "id", "pesid", "data_inversa", "dia_semana", "horario", "uf", "br", "km",
    "municipio", "causa_principal", "causa_acidente", "ordem_tipo_acidente",
    "tipo_acidente", "classificacao_acidente", "fase_dia", "sentido_via",
    "condicao_metereologica", "tipo_pista", "tracado_via", "uso_solo",
    "id_veiculo", "tipo_veiculo", "marca", "ano_fabricacao_veiculo",
    "tipo_envolvido", "estado_fisico", "idade", "sexo", "latitude", "longitude",
    "regional", "delegacia", "uop",
]

# The 30 export columns the model needs, in staging order.
REQUIRED_COLUMNS = [
    "id", "data_inversa", "horario", "latitude", "longitude",
    "classificacao_acidente", "uf", "municipio", "uso_solo", "br", "km",
    "tipo_pista", "sentido_via", "tracado_via", "fase_dia",
    "condicao_metereologica", "delegacia", "regional", "uop", "causa_acidente",
    "causa_principal", "id_veiculo", "tipo_veiculo", "marca",
    "ano_fabricacao_veiculo", "pesid", "sexo", "tipo_envolvido", "idade",
    "estado_fisico",
]

# Landing metadata carried by crash_records next to the export columns.
LANDING_COLUMNS = ["source_file", "line_no", "batch_id", "received_at"]

# Typed staging schema (clean_staging output).
STAGING_TYPES = {
    "id": "bigint", "data_inversa": "date", "latitude": "double",
    "longitude": "double", "km": "double", "causa_principal": "boolean",
    "id_veiculo": "bigint", "ano_fabricacao_veiculo": "bigint",
    "pesid": "bigint", "idade": "bigint",
}


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]  # (name, Spark SQL type)
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)


# Model tables in the order the model is listed and written.
TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in [
        TableSpec("Acidente", (("ID", "bigint"), ("Data", "date"), ("Horario", "string"),
                               ("Latitude", "double"), ("Longitude", "double"),
                               ("Classificacao", "string"), ("TID", "bigint"),
                               ("CID", "bigint"), ("DID", "string")),
                  ("ID",), ("Data", "Horario")),
        TableSpec("Veiculo", (("ID", "bigint"), ("Tipo", "string"), ("Marca", "string"),
                              ("Ano_fabricacao", "bigint")),
                  ("ID",), ("Tipo", "Marca", "Ano_fabricacao")),
        TableSpec("Vitima", (("ID", "bigint"), ("Sexo", "string")), ("ID",)),
        TableSpec("Trecho", (("ID", "bigint"), ("Area_urbana", "boolean"), ("Br", "string"),
                             ("Km", "double"), ("Tipo_pista", "string"),
                             ("Sentido_via", "string"), ("MID", "bigint")), ("ID",)),
        TableSpec("Tracado_via", (("TID", "bigint"), ("Tipo", "string")), ("TID", "Tipo")),
        TableSpec("Municipio", (("ID", "bigint"), ("Nome", "string"), ("UF", "string")), ("ID",)),
        TableSpec("Condicao_climatica", (("ID", "bigint"), ("Fase_dia", "string"),
                                         ("Descricao", "string")), ("ID",)),
        TableSpec("Delegacia", (("ID", "string"), ("Regional", "string"), ("UOP", "string")),
                  ("ID",)),
        TableSpec("Causa", (("ID", "bigint"), ("Descricao", "string")), ("ID",)),
        TableSpec("Envolveu_veiculo", (("VID", "bigint"), ("AID", "bigint")), ("VID", "AID")),
        TableSpec("Envolveu_vitima", (("PID", "bigint"), ("AID", "bigint"), ("Idade", "bigint"),
                                      ("Estado_fisico", "string")), ("PID", "AID")),
        TableSpec("Tem_causa", (("AID", "bigint"), ("CID", "bigint"), ("Principal", "boolean")),
                  ("AID", "CID")),
    ]
}

TABLE_NAMES = list(TABLES)

# Foreign keys: (child table, child column, parent table); the parent column is ID.
FOREIGN_KEYS = [
    ("Acidente", "TID", "Trecho"),
    ("Acidente", "CID", "Condicao_climatica"),
    ("Acidente", "DID", "Delegacia"),
    ("Trecho", "MID", "Municipio"),
    ("Tracado_via", "TID", "Trecho"),
    ("Envolveu_veiculo", "VID", "Veiculo"),
    ("Envolveu_veiculo", "AID", "Acidente"),
    ("Envolveu_vitima", "PID", "Vitima"),
    ("Envolveu_vitima", "AID", "Acidente"),
    ("Tem_causa", "AID", "Acidente"),
    ("Tem_causa", "CID", "Causa"),
]
