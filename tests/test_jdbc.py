"""JDBC connection settings (the database paths themselves need a running database)."""

from netpulse.sources.jdbc import connection_properties


def test_postgresql_targets_send_text_as_untyped_parameters():
    # made-up credentials for the test
    props = connection_properties("metrics_writer", "not-a-secret", "org.postgresql.Driver")
    assert props["stringtype"] == "unspecified"
    assert props["driver"] == "org.postgresql.Driver"


def test_other_drivers_keep_their_defaults():
    props = connection_properties("metrics_writer", "not-a-secret", "org.apache.derby.jdbc.EmbeddedDriver")
    assert "stringtype" not in props
