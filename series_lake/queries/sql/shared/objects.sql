-- uses: files
SELECT * FROM files JOIN landing_objects USING (object_key) WHERE source = 'objects'
