"""Display colours as array<int> Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Opacity used for every density colour.
DENSITY_ALPHA = 180


def density_color(norm: Column | str) -> Column:
    """Blue -> grey -> red ramp for a scaled density in [0, 1].

    Returned as [b, g, r, alpha]: low densities are blue, high ones red.
    Below 0.5 red fades from 255 to 128 while green and blue rise to 128;
    above it red and green fall to 0 and blue rises to 255.  Channels are
    truncated toward zero.
    """
    x = F.col(norm) if isinstance(norm, str) else norm
    low = x < 0.5
    t = F.when(low, x / 0.5).otherwise((x - 0.5) / 0.5)
    r = F.when(low, 255 * (1 - t) + 128 * t).otherwise(128 * (1 - t))
    g = F.when(low, 128 * t).otherwise(128 * (1 - t))
    b = F.when(low, 128 * t).otherwise(128 * (1 - t) + 255 * t)
    channels = [c.cast("int") for c in (b, g, r)]
    return F.when(x.isNotNull(), F.array(*channels, F.lit(DENSITY_ALPHA)))


def name_hash(name: Column | str) -> Column:
    """First 32 bits of the MD5 digest of the UTF-8 name, as a non-negative long."""
    n = F.col(name) if isinstance(name, str) else name
    return F.conv(F.substring(F.md5(F.encode(n, "UTF-8")), 1, 8), 16, 10).cast("long")


def name_color(name: Column | str) -> Column:
    """Stable RGB colour of a stop name: [h mod 255, 3h mod 255, 7h mod 255].

    h < 2^32, so 7h fits a long and nothing overflows.
    """
    h = name_hash(name)
    return F.when(h.isNotNull(), F.array(*[F.pmod(h * m, F.lit(255)).cast("int") for m in (1, 3, 7)]))
