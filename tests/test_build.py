"""The load job: completion marker, reuse, validation failures, refresh."""

import pytest

from roadlens.operators.clean import clean_staging
from roadlens.plans.build import build_model, load_or_build
from roadlens.plans.store import ModelStore, ModelValidationError
from roadlens.session import METHOD_LIMIT, list_dirs, path_exists, work_path
from roadlens.sources.landed import read_landed
from tests.fixtures import edge_frame, edge_rows


def test_marker_and_reuse(spark, data_dir, tmp_path):
    root = str(tmp_path / "model")
    raw = read_landed(spark, f"{data_dir}/sf0.001")
    first = {r.table_name: r.row_count for r in build_model(spark, raw, root).collect()}
    versions = list_dirs(spark, root)
    assert len(versions) == 1
    assert path_exists(spark, f"{root}/{versions[0]}/_MODEL_COMPLETE/_SUCCESS")
    second = {r.table_name: r.row_count for r in build_model(spark, raw, root).collect()}
    assert first == second and list_dirs(spark, root) == versions
    assert {t.name.lower() for t in spark.catalog.listTables()} >= {n.lower() for n in first}


def test_unfinished_build_is_redone(spark, data_dir, tmp_path):
    root = str(tmp_path / "model")
    raw = read_landed(spark, f"{data_dir}/sf0.001")
    # A build stopped before its marker: tables without a completion marker.
    stale = "v-00000000000000000000-deadbeef-adhoc"
    spark.range(3).write.parquet(f"{root}/{stale}/Acidente")
    assert ModelStore(spark, root).latest("*") is None
    model = load_or_build(spark, raw, root)
    assert model.counts["Acidente"] > 0
    assert ModelStore(spark, root).latest("*") != stale


def test_violations_fail_without_marker(spark, tmp_path):
    root = str(tmp_path / "model")
    lines = edge_rows()
    # The same person with two different sexes breaks Vitima's key.
    conflicting = list(lines[0])
    conflicting[26] = "Feminino"
    raw = edge_frame(spark, lines + [tuple(conflicting)])
    with pytest.raises(ModelValidationError, match="Vitima"):
        load_or_build(spark, raw, root)
    assert ModelStore(spark, root).latest("*") is None
    assert list_dirs(spark, root) == []


def test_odd_data_fails_validation(spark, data_dir, tmp_path):
    raw = read_landed(spark, f"{data_dir}/odd")
    with pytest.raises(ModelValidationError):
        load_or_build(spark, raw, str(tmp_path / "model"))


def test_work_paths_live_below_checkpoint_dir(spark):
    assert work_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir").rstrip("/"))


def test_revision_upsert_is_written_once(spark, data_dir, tmp_path):
    from roadlens.plans.landing import upsert_revisions
    from roadlens.sources.landed import read_revisions

    raw = read_landed(spark, f"{data_dir}/sf0.001")
    rev = read_revisions(spark, f"{data_dir}/sf0.001")
    root = str(tmp_path / "landed")
    first = upsert_revisions(spark, raw, rev, root).count()
    versions = list_dirs(spark, root)
    assert upsert_revisions(spark, raw, rev, root).count() == first
    assert list_dirs(spark, root) == versions and len(versions) == 1


def _with(overrides):
    from tests.fixtures import BASE
    from roadlens.schema import REQUIRED_COLUMNS

    return tuple({**BASE, **overrides}[c] for c in REQUIRED_COLUMNS)


def test_empty_input_gives_empty_tables(spark, tmp_path):
    counts = {r.table_name: r.row_count
              for r in build_model(spark, edge_frame(spark, []), str(tmp_path / "m")).collect()}
    assert len(counts) == 12 and set(counts.values()) == {0}


def test_cause_flagged_both_ways_fails(spark, tmp_path):
    # One accident and cause marked both main and not main breaks Tem_causa's key.
    rows = edge_rows() + [_with({"causa_principal": "Não"})]
    with pytest.raises(ModelValidationError, match="Tem_causa pk_duplicate"):
        load_or_build(spark, edge_frame(spark, rows), str(tmp_path / "m"))


def test_missing_make_fails_not_null(spark, tmp_path):
    # A surviving line whose make is the sentinel NA/NA leaves Veiculo.Marca null.
    rows = edge_rows() + [_with({"id": "8", "pesid": "81", "id_veiculo": "801", "marca": "NA/NA"})]
    with pytest.raises(ModelValidationError, match="Veiculo.Marca not_null=1"):
        load_or_build(spark, edge_frame(spark, rows), str(tmp_path / "m"))


def test_bad_id_or_date_fails_the_load(spark):
    for bad in ({"id": "x"}, {"data_inversa": "01/03/2024"}):
        with pytest.raises(Exception, match="not a whole number|not an ISO date"):
            clean_staging(edge_frame(spark, [_with(bad)])).collect()


def test_scientific_id_is_accepted(spark):
    got = clean_staging(edge_frame(spark, [_with({"id": "1e+05"})])).first()
    assert got.id == 100000


def test_lines_are_cleaned_in_compiled_methods(spark, tmp_path):
    before, seen = spark.conf.get(METHOD_LIMIT), []

    class Stopped(Exception):
        pass

    class Lines:
        """Staging rows whose write notes the session's setting and stops."""

        @property
        def write(self):
            seen.append(spark.conf.get(METHOD_LIMIT))
            raise Stopped

    with pytest.raises(Stopped):
        ModelStore(spark, str(tmp_path)).build(Lines(), None)
    assert seen == ["8000"] and spark.conf.get(METHOD_LIMIT) == before
