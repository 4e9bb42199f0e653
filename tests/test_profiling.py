from sparkwise.operators.profiling import range_sum


def test_range_sum_exceeds_32_bits(spark):
    assert range_sum(spark, 1, 100000).first().total == 4999950000


def test_empty_range(spark):
    assert range_sum(spark, 5, 5).first().total == 0
