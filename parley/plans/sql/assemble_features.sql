-- int1, int2, int3 as a double array; rows with a null skipped.
SELECT sample_id, [int1::DOUBLE, int2::DOUBLE, int3::DOUBLE] AS features FROM numeric_samples
WHERE int1 IS NOT NULL AND int2 IS NOT NULL AND int3 IS NOT NULL
