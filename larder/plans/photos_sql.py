"""DuckDB reference query used to test the photo index job."""

IMAGE_FOLDER_INDEX = r"""
    SELECT file_path, split_part(file_path, '/', 1) AS class_name,
           (dense_rank() OVER (ORDER BY class_name) - 1)::INT AS class_index,
           IF(row_number() OVER (PARTITION BY class_name
                                 ORDER BY regexp_extract(file_path, '(?s)(.*)/', 1),
                                          regexp_extract(file_path, '[^/]*$'))
                  <= count(*) OVER (PARTITION BY class_name) // 5,
              'validation', 'training') AS subset
    FROM food_images
    WHERE regexp_full_match(file_path, '(?is).*/.*\.(png|jpe?g|bmp|ppm|tiff?)')"""
