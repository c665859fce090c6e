"""Column expressions: time parsing, JSON and Avro payload codecs."""
