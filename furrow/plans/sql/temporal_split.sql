-- uses: build_panel
SELECT *, CASE WHEN year BETWEEN 2000 AND 2019 THEN 'train'
               WHEN year BETWEEN 2020 AND 2025 THEN 'test'
               ELSE 'unused' END AS used_for,
       CASE WHEN year BETWEEN 2020 AND 2025 THEN 'TEST' ELSE 'TRAIN' END AS split_label
FROM build_panel
