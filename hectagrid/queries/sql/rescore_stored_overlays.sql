-- Scoring a stored overlay gives what cutting and scoring in one go gives.
SELECT * FROM calculate_layer
