"""Settings of the sessions that the library builds."""

import random

from souk.session import RECOMMENDED_CONF


def test_shuffles_shorten_hexadecimal_ids(spark):
    jvm, rng = spark.sparkContext._jvm, random.Random(5)
    conf = jvm.org.apache.spark.SparkConf(False)
    for key, value in RECOMMENDED_CONF.items():
        conf.set(key, value)
    codec = getattr(getattr(jvm.org.apache.spark.io, "CompressionCodec$"), "MODULE$").createCodec(conf)
    ids = "".join(f"{rng.getrandbits(128):032x}" for _ in range(2000)).encode()
    packed = jvm.java.io.ByteArrayOutputStream()
    out = codec.compressedOutputStream(packed)
    out.write(bytearray(ids))
    out.close()
    assert packed.size() < 0.65 * len(ids)
