-- uses: ranked_landmarks
SELECT image_id, rank, landmark_id, distance FROM ranked_landmarks WHERE rank <= 5
