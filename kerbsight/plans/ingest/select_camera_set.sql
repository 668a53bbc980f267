SELECT CASE WHEN number > 10 THEN 'demo' ELSE 'dev' END AS mode, frame_id, camera_id, number::INTEGER AS camera_number,
       image_id
FROM frames JOIN range(1, 21) AS numbers(number) ON camera_id = printf('cam_%02d', number)
