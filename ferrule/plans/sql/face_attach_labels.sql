SELECT i.image_id, i.path, l.label
FROM face_images i JOIN face_labels l USING (image_id)
WHERE i.split = 'train' AND i.pixels IS NOT NULL AND i.channels IN (1, 3) AND i.height > 0 AND i.width > 0
  AND octet_length(i.pixels) = i.height * i.width * i.channels
