import pytest


@pytest.fixture(scope="package", autouse=True)
def workers_without_the_package(spark, tmp_path_factory):
    """Run all corpus operator tests on workers that cannot import this library."""
    stub_dir = tmp_path_factory.mktemp("bare")
    (stub_dir / "shiftledger.py").write_text(
        "raise ModuleNotFoundError('not on this worker')"
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(spark.sparkContext.environment, "PYTHONPATH", str(stub_dir))
        patch.setitem(spark.sparkContext.environment, "PYTHONSAFEPATH", "1")
        yield
