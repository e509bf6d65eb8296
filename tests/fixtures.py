"""Small made-up accident lines with known answers.

Every value here is invented for the tests; the rows follow the export's
column layout. Each row is a base line with a few overrides, chosen so that
each one pins down one rule of cleaning, normalization or reporting.
"""

from roadlens.schema import REQUIRED_COLUMNS

BASE = {
    "id": "1", "data_inversa": "2024-03-01", "horario": "08:00:00", "latitude": "-19,9",
    "longitude": "-44,1", "classificacao_acidente": "Fatal", "uf": "MG", "municipio": "BETIM",
    "uso_solo": "Sim", "br": "381", "km": "10,4", "tipo_pista": "Dupla", "sentido_via": "Crescente",
    "tracado_via": "Reta", "fase_dia": "Pleno dia", "condicao_metereologica": "Chuva",
    "delegacia": "DEL01", "regional": "REG1", "uop": "UOP2", "causa_acidente": "Velocidade",
    "causa_principal": "Sim", "id_veiculo": "101", "tipo_veiculo": "Automóvel", "marca": "A",
    "ano_fabricacao_veiculo": "2010", "pesid": "11", "sexo": "Masculino",
    "tipo_envolvido": "Condutor", "idade": "30", "estado_fisico": "Óbito",
}

OVERRIDES = [
    {},  # an ordinary line
    {"causa_acidente": "Sono", "causa_principal": "Não"},  # a second cause of the same person
    {"pesid": "12", "idade": "2024"},  # absurd age kept; a second death in one accident
    {"id": "2", "pesid": "21", "id_veiculo": "201", "km": "10,9", "data_inversa": "2024-03-02",
     "uop": "UOP1", "tipo_veiculo": "Outros", "marca": "B", "estado_fisico": "Ileso",
     "idade": "NA"},  # km truncation, strict date bound, station unit conflict
    {"id": "3", "pesid": "31", "id_veiculo": "301", "br": "NA"},  # no segment, null highway
    {"id": "4", "pesid": "41", "id_veiculo": "401", "classificacao_acidente": "NA"},  # orphans
    {"id": "5", "pesid": "NA", "id_veiculo": "501"},  # dropped line, vanished accident
    {"id": "6", "pesid": "61", "id_veiculo": "601", "uso_solo": "Ignorado", "fase_dia": "NA",
     "estado_fisico": "Ileso"},  # dimension rows nothing points at
    {"id": "7", "pesid": "71", "id_veiculo": "701", "uf": "SP", "br": "116", "latitude": "-23,5",
     "longitude": "-46,6", "tracado_via": "Reta;Curva", "condicao_metereologica": " NA ",
     "idade": "abc", "estado_fisico": "Ileso", "causa_acidente": "Sono"},  # padded sentinel
]


def edge_rows() -> list[tuple]:
    return [tuple({**BASE, **o}[c] for c in REQUIRED_COLUMNS) for o in OVERRIDES]


def edge_frame(spark, rows=None):
    schema = ", ".join(f"{c} string" for c in REQUIRED_COLUMNS)
    return spark.createDataFrame(rows if rows is not None else edge_rows(), schema)
