-- The first fifth of each class, rounded up, is held out.
-- uses: seeded_places
SELECT cohort, record_id, target, if(place <= ceil(n_class / 5), 'test', 'train') AS split FROM seeded_places
