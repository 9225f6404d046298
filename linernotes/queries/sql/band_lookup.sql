SELECT * FROM wh_bands WHERE band_id = 28570
