from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace
from zipfile import ZipFile

from pyspark import SparkFiles

from arrears.llm.workers import distribute_package


def test_concurrent_calls_block_until_one_complete_archive_is_distributed(
    monkeypatch, tmp_path
):
    monkeypatch.setattr(SparkFiles, "getRootDirectory", lambda: str(tmp_path))
    archive_paths = []
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(addPyFile=archive_paths.append)
    )

    def distribute_and_count_archives(_):
        distribute_package(session)
        return len(archive_paths)

    with ThreadPoolExecutor(8) as pool:
        assert list(pool.map(distribute_and_count_archives, range(8))) == [1] * 8
    with ZipFile(archive_paths[0]) as archive:
        assert "arrears/llm/workers.py" in archive.namelist()
