"""Writing small Avro container files for tests, with Avro's own Java writer.

Records are given as Python tuples, turned into Avro's JSON encoding (union
values wrapped with their branch name) and decoded by the JVM, so the files
are genuine Avro containers with the given writer schema.
"""

from __future__ import annotations

import json


def _branch(avro_type) -> str | None:
    if isinstance(avro_type, list):
        return next(t for t in avro_type if t != "null")
    return None


def write_avro(spark, path: str, schema: dict, rows: list[tuple], codec: str | None = None, block_size: int = 0) -> None:
    jvm = spark.sparkContext._jvm
    avro_schema = jvm.org.apache.avro.Schema.Parser().parse(json.dumps(schema))
    writer = jvm.org.apache.avro.file.DataFileWriter(jvm.org.apache.avro.generic.GenericDatumWriter(avro_schema))
    if codec == "snappy":
        writer.setCodec(jvm.org.apache.avro.file.CodecFactory.snappyCodec())
    if block_size:
        writer.setSyncInterval(block_size)
    writer.create(avro_schema, jvm.java.io.File(path))
    fields = schema["fields"]
    texts = []
    for row in rows:
        record = {}
        for field, value in zip(fields, row):
            branch = _branch(field["type"])
            record[field["name"]] = {branch: value} if (branch and value is not None) else value
        texts.append(json.dumps(record))
    decoder = jvm.org.apache.avro.io.DecoderFactory.get().jsonDecoder(avro_schema, "\n".join(texts))
    reader = jvm.org.apache.avro.generic.GenericDatumReader(avro_schema)
    for _ in rows:
        writer.append(reader.read(None, decoder))
    writer.close()


def birth_schema(nullable: bool = True, **overrides) -> dict:
    """The five-field record schema; ``overrides`` replace a field's type, or drop it with None."""
    types = {"state": "string", "gender": "string", "year": "long", "name": "string", "number": "long"}
    fields = []
    for name, t in types.items():
        t = overrides.get(name, t)
        if name in overrides and overrides[name] is None:
            continue
        fields.append({"name": name, "type": ["null", t] if nullable else t})
    return {"type": "record", "name": "Birth", "fields": fields}
