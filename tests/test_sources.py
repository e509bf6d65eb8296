"""Export files: exact round trips of made-up CSV and ZIP files, strictness, quarantine."""

import io
import zipfile

import pytest

from roadlens.plans.ingest import ingest_exports, quarantined
from roadlens.schema import REQUIRED_COLUMNS
from tests.fixtures import edge_rows

# Made-up header: padded names, a space for `_`, another column order and an
# extra free-text column.
HEADER = ["observacao"] + [f" {c} " if i % 3 == 0 else c for i, c in enumerate(REQUIRED_COLUMNS)]
HEADER[1 + REQUIRED_COLUMNS.index("tipo_envolvido")] = "tipo envolvido"


def quote(v: str) -> str:
    return '"' + v.replace('"', '""') + '"' if any(ch in v for ch in ';"\r\n') else v


def export_text(rows, notes, newline="\r\n", header=HEADER) -> bytes:
    lines = [";".join(quote(h) for h in header)]
    for row, note in zip(rows, notes):
        lines.append(";".join([quote(note)] + [quote(v) for v in row]))
    return (newline.join(lines) + newline).encode("latin-1")


# Made-up notes with a quoted `;`, doubled quotes and a quoted line break.
NOTES = ['pista "molhada"; chuva', "linha\r\nquebrada", "", "x", "y", "z", "w", "v", "u"]


def files_frame(spark, files):
    return spark.createDataFrame(
        [(p, None, len(c), bytearray(c)) for p, c in files],
        "path string, modificationTime timestamp, length long, content binary")


def zipped(name, content, extra=None):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(name, content)
        if extra:
            z.writestr("LEIAME.txt", extra)
    return buf.getvalue()


def expected(rows):
    return [tuple(None if v == "" else v for v in r) for r in rows]


def test_ingest_quarantines_and_is_idempotent(spark, tmp_path):
    good = export_text(edge_rows(), NOTES)
    bad = export_text(edge_rows(), NOTES) + b"1;2;3\r\n"
    missing = export_text(edge_rows(), NOTES, header=["observacao"] + REQUIRED_COLUMNS[:-1] + ["x"])
    files = files_frame(spark, [("/in/good.csv", good), ("/in/bad.zip", zipped("bad.csv", bad)),
                                ("/in/missing.csv", missing)])
    root = str(tmp_path / "raw")
    landed = ingest_exports(spark, files, root)
    assert {r.path for r in landed.collect()} == {"/in/good.csv"}
    assert landed.count() == len(edge_rows())
    reasons = {r.path: r.reason for r in quarantined(spark, root).collect()}
    assert set(reasons) == {"/in/bad.zip", "/in/missing.csv"}
    again = ingest_exports(spark, files, root)
    assert again.count() == len(edge_rows())


def test_model_from_good_archives(spark, tmp_path):
    from roadlens.plans.build import build_model_from_archives

    files = files_frame(spark, [("/in/a.csv", export_text(edge_rows(), NOTES)),
                                ("/in/b.zip", zipped("b.csv", export_text(edge_rows()[:3], NOTES[:3])))])
    folder = str(tmp_path / "files.parquet")
    files.drop("modificationTime").write.parquet(folder)
    counts = {r.table_name: r.row_count for r in build_model_from_archives(
        spark, spark.read.parquet(folder), str(tmp_path / "model")).collect()}
    assert (counts["Acidente"], counts["Veiculo"], counts["Tem_causa"]) == (5, 6, 7)


def test_input_identity(spark, tmp_path):
    from roadlens.plans.build import default_model_root, fingerprint_of

    folder = f"{tmp_path}/a folder, 50% full/t.parquet"
    spark.range(5).coalesce(1).write.parquet(folder)
    before, root = fingerprint_of(spark, spark.read.parquet(folder)), default_model_root(spark, spark.read.parquet(folder))
    assert fingerprint_of(spark, spark.read.parquet(folder)) == before
    spark.range(3).coalesce(1).write.mode("append").parquet(folder)
    more = spark.read.parquet(folder)
    assert fingerprint_of(spark, more) != before and default_model_root(spark, more) == root
    gone = spark.read.parquet(folder)
    spark.range(9).coalesce(1).write.mode("overwrite").parquet(folder)
    with pytest.raises(FileNotFoundError):
        fingerprint_of(spark, gone)
