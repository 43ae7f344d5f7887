import pytest

from spendcast.versions import VersionLog


def test_newest_version_counts(spark, tmp_dir):
    log = VersionLog(spark, f"{tmp_dir}/versions")
    assert log.latest() is None
    assert log.publish({"data": "é"}) == 1 and log.publish({"data": "b"}) == 2
    assert log.latest() == {"data": "b"} and log.get(1) == {"data": "é"}
    with pytest.raises(FileExistsError):
        log.put(2, {"data": "c"})
    assert VersionLog(spark, f"{tmp_dir}/versions").latest() == {"data": "b"}
