"""Bitmap prefilter that drops wide rows before the shuffle of an exact join to an id list that may be too large to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_BITMAPS = 256
_BITS_PER_BITMAP = 32_768


def prefilter_by_ids(df: DataFrame, ids_df: DataFrame, id_col: str) -> DataFrame:
    """Return all rows of ``df`` whose numeric id is in ``ids_df``, plus some false positives, without shuffling ``df``.

    Each id sets one of 8 million bits, so the broadcast is at most 1 MB. The false positive rate is about 1% per
    80,000 ids. With a very large id list or non-numeric ids, every row passes the filter.
    """
    # Cast to double so that equal ids hash to the same value even if the two sides have different types.
    slot = F.pmod(
        F.xxhash64(F.col(id_col).try_cast("double")),
        F.lit(_NUM_BITMAPS * _BITS_PER_BITMAP),
    )
    bitmap_idx = slot % _NUM_BITMAPS
    bit_idx = F.floor(slot / _NUM_BITMAPS)
    bitmaps = ids_df.groupBy(bitmap_idx.alias("_bitmap")).agg(
        F.bitmap_construct_agg(bit_idx).alias("_bits")
    )
    byte = F.conv(
        F.hex(F.substr("_bits", F.floor(bit_idx / 8).cast("int") + 1, F.lit(1))), 16, 10
    ).cast("int")
    is_set = F.bit_get(byte, (bit_idx % 8).cast("int")) == 1
    return df.join(
        F.broadcast(bitmaps), (bitmap_idx == F.col("_bitmap")) & is_set, "left_semi"
    )
