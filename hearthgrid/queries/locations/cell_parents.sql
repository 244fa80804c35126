SELECT h3_7, printf('%015x', (bits & ~(15::BIGINT << 52)) | (6::BIGINT << 52) | 134217727) AS h3_6,
       printf('%015x', (bits & ~(15::BIGINT << 52)) | (5::BIGINT << 52) | 1073741823) AS h3_5
FROM (SELECT h3_7, ('0x' || h3_7)::BIGINT AS bits
      FROM (SELECT h3_7 FROM location_cells UNION SELECT h3_7 FROM grid_cells)
      WHERE h3_7 IS NOT NULL)
