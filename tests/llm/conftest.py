from tests.conftest import scratch, sf001, sf01, spark
