"""Models brought up to date from changed lines alone equal models that are built anew."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from roadlens.plans import jobs
from roadlens.plans.extend import extend_model
from roadlens.plans.store import ModelStore, ModelValidationError
from roadlens.schema import EXPORT_COLUMNS, REQUIRED_COLUMNS
from roadlens.session import list_dirs, new_path, remove_own_path
from tests.fixtures import BASE, edge_frame, edge_rows


def line(**values):
    return tuple({**BASE, **values}[c] for c in REQUIRED_COLUMNS)


@pytest.mark.parametrize("bad, message", [
    ({"sexo": "Feminino"}, "Vitima pk_duplicate=1"),
    ({"id": "30", "pesid": "301", "id_veiculo": "3001", "marca": "NA/NA"}, "Veiculo.Marca not_null=1"),
])
def test_a_bad_load_leaves_the_previous_build(spark, tmp_path, bad, message):
    first = extend_model(spark, edge_frame(spark), str(tmp_path), "1")
    before = list_dirs(spark, str(tmp_path))
    with pytest.raises(ModelValidationError, match=message):
        extend_model(spark, edge_frame(spark, [line(**bad)]), str(tmp_path), "2")
    assert list_dirs(spark, str(tmp_path)) == before
    assert ModelStore(spark, str(tmp_path)).load(ModelStore(spark, str(tmp_path)).latest()).counts == first.counts


def revised(spark, tmp_path):
    """Landed lines and revisions in files: accident 1 gets another vehicle, 7 another time, and loses its state."""
    def rows(frame, name, **extra):
        given = frame.select(*(F.col(c) if c in frame.columns else F.lit(None).cast("string").alias(c) for c in EXPORT_COLUMNS),
                             *(F.lit(v).alias(k) for k, v in extra.items()))
        given.write.mode("append").parquet(str(tmp_path / name))
    rows(edge_frame(spark, edge_rows() + [line(id=" 01", pesid="13", idade="9")]), "landed")
    day = dt.datetime(2025, 2, 1)
    rows(edge_frame(spark, [line(marca="Z", id_veiculo="109")]), "revisions",
         revision_id=5, published_at=day)
    rows(edge_frame(spark, [line(id="7 ", pesid="71", id_veiculo="701", uf="NA", horario="09:00:00", causa_acidente="Chuva")]), "revisions",
         revision_id=6, published_at=day + dt.timedelta(90))
    return (spark.read.parquet(str(tmp_path / n)) for n in ("landed", "revisions"))


def test_only_own_folders_are_deleted(spark, tmp_path):
    with pytest.raises(PermissionError):
        remove_own_path(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        new_path(spark, str(tmp_path))


def test_publishing_reuses_the_finished_model(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    jobs.build_model_job(spark, folder)
    root = jobs.root_of(spark, "models", folder)
    before = list_dirs(spark, root)
    models = root.rsplit("/", 1)[0]
    roots = list_dirs(spark, models)
    assert jobs.publish_reports_job(spark, folder).count() == 18
    assert list_dirs(spark, root) == before and list_dirs(spark, models) == roots
