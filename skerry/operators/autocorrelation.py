"""Sums of lagged products at every lag, for series that are too long for one task.

Multiplying all pairs of values, or even of blocks, is quadratic. Instead, take the FFT of each
block, correlate each frequency band across blocks, and take the inverse FFT at each block
offset. This is exact, runs in O(n log n), and no group holds much more than one block
per chain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def _decode_spectrum(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["spectrum"].to_pylist()), complex)


def _block_spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = []
        for row_index, shape in enumerate(batch.select(["span", "blocks"]).to_pylist()):
            spectrum = np.fft.rfft(
                batch["deviations"][row_index].values.to_numpy(), 2 * shape["span"]
            )
            bands = np.array_split(spectrum, min(shape["blocks"], len(spectrum)))
            records += [
                (row_index, band, values.tobytes()) for band, values in enumerate(bands)
            ]
        row_indices, bands, spectra = map(pa.array, zip(*records))
        keys = batch.select(["run_id", "chain_no", "block"]).take(row_indices)
        yield keys.append_column("band", bands).append_column("spectrum", spectra)


def _correlate_blocks(band: pa.Table) -> pa.Table:
    band = band.sort_by([("chain_no", "ascending"), ("block", "ascending")])
    num_blocks = band["block"][-1].as_py() + 1
    spectra = _decode_spectrum(band).reshape(len(band) // num_blocks, num_blocks, -1)
    power = (np.abs(np.fft.fft(spectra, 2 * num_blocks, axis=1)) ** 2).sum(axis=0)
    by_offset = [values.tobytes() for values in np.fft.ifft(power, axis=0)[:num_blocks]]
    chain = band.slice(0, num_blocks)
    return pa.table(
        {
            "run_id": chain["run_id"],
            "offset": chain["block"],
            "band": chain["band"],
            "spectrum": by_offset,
        }
    )


def _products_at_offset(bands: pa.Table) -> pa.Table:
    spectrum = _decode_spectrum(bands.sort_by("band"))
    span = len(spectrum) - 1
    offset = bands["offset"][0].as_py()
    products = np.roll(np.fft.irfft(spectrum), span)
    return pa.table(
        {
            "run_id": bands["run_id"][:1],
            "first_lag": [(offset - 1) * span],
            "products": [products],
        }
    )


def lagged_products(blocks: DataFrame) -> DataFrame:
    """Return arrays of `products` for consecutive lags from `first_lag`, summed over each run's chains.

    Each chain of a `run_id` has `blocks` input rows, indexed by `block`. Each row holds `span`
    `deviations`, though the last may hold fewer. A lag can appear in two output arrays, so callers
    must add both entries. Negative lags should be ignored.
    """
    return (
        blocks.mapInArrow(
            _block_spectra,
            "run_id BIGINT, chain_no INT, block BIGINT, band BIGINT, spectrum BINARY",
        )
        .groupBy("run_id", "band")
        .applyInArrow(
            _correlate_blocks,
            "run_id BIGINT, offset BIGINT, band BIGINT, spectrum BINARY",
        )
        .groupBy("run_id", "offset")
        .applyInArrow(
            _products_at_offset,
            "run_id BIGINT, first_lag BIGINT, products ARRAY<DOUBLE>",
        )
    )
