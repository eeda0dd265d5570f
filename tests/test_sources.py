from fraudflow.sources.tables import kafka_sink_options, kafka_source_options


def test_kafka_source_options_with_login():
    # Credentials made up for the test.
    options = kafka_source_options("broker:9092", "payments", username="ingest", password="not-a-secret")
    assert options["subscribe"] == "payments"
    assert options["startingOffsets"] == "latest" and options["failOnDataLoss"] == "false"
    assert options["kafka.sasl.mechanism"] == "SCRAM-SHA-512"
    assert 'username="ingest" password="not-a-secret"' in options["kafka.sasl.jaas.config"]


def test_kafka_sink_options_without_login():
    options = kafka_sink_options("broker:9092", "payments-dlq")
    assert options == {"kafka.bootstrap.servers": "broker:9092", "topic": "payments-dlq"}
