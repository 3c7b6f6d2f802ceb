-- include: intensities
SELECT feed, codigo, arrival_ts, intensidad, intensity FROM intens
