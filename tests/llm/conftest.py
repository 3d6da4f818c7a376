from tests.conftest import odd, sf0001, sf001, spark  # noqa: F401
