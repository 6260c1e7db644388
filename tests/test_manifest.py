import pytest
from pyspark.errors import AnalysisException

from dimforge.plans.manifest import WITHDRAWN, Draft, Manifest, ManifestConflict


def entry(source, stamp):
    return {"step": "warehouse", "source": source, "load_date": stamp, "record_count": 1}


def test_of_two_writers_only_the_first_records(spark, tmp_path):
    one, two = (Manifest(spark, f"{tmp_path}/manifest") for _ in range(2))
    assert one.rows() == two.rows() == []
    one.append([entry("a", "1"), entry("b", "1")])
    with pytest.raises(ManifestConflict):
        two.append([entry("c", "1")])
    two.refresh()
    two.append([entry("c", "1")])
    one.refresh()
    assert [(r["source"], r["seq"]) for r in one.rows()] == [("a", 0), ("b", 1), ("c", 2)]
    assert sorted(p.name for p in tmp_path.iterdir()) == ["manifest"]


def test_a_draft_shows_only_once_published(spark, tmp_path):
    manifest = Manifest(spark, f"{tmp_path}/manifest")
    manifest.append([entry("a", "1"), entry("a", "2"), entry("a", "3")])
    draft = Draft(manifest)
    draft.append([{"step": WITHDRAWN, "source": "a", "load_date": "2"}])
    draft.roll_back("2", ("warehouse",))
    draft.append([entry("a", "3")])
    assert [r["load_date"] for r in draft.rows("warehouse")] == ["1", "3"]
    assert [r["load_date"] for r in Manifest(spark, manifest.path).rows("warehouse")] == ["1", "2", "3"]
    draft.publish()
    again = Manifest(spark, manifest.path)
    assert [tuple(r) for r in again.rows()] == [tuple(r) for r in draft.rows()] and again.recorded_loads(WITHDRAWN) == {"2"}


def test_only_a_missing_manifest_is_empty(spark, tmp_path):
    (tmp_path / "manifest").mkdir()
    (tmp_path / "manifest" / "entries-0.parquet").write_text("not a table")
    with pytest.raises(Exception) as error:
        Manifest(spark, f"{tmp_path}/manifest").rows()
    assert not isinstance(error.value, AnalysisException) or "PATH_NOT_FOUND" not in str(error.value)
